-- Silver customers: newest extract per id, cleaned contacts, tenure and bands, drop rules.
WITH s AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1
), c AS (
  SELECT * REPLACE (concat_ws(' ', first_name, last_name) AS full_name,
                    lower(trim(email)) AS email,
                    regexp_replace(phone, '[^0-9+]', '', 'g') AS phone),
    date_diff('day', CAST(account_open_date AT TIME ZONE 'UTC' AS DATE), DATE '2025-01-01')
      AS tenure
  FROM s
)
SELECT customer_id, first_name, last_name, full_name, email, phone, date_of_birth, age, address,
  city, state, zip_code, country, ssn_last_4, credit_score, risk_rating, customer_segment,
  account_open_date, kyc_verified, kyc_verification_date, employment_status, occupation,
  annual_income, account_status, preferred_contact, marketing_opt_in, online_banking_enabled,
  mobile_app_user, created_at, updated_at,
  'XXX-XX-' || ssn_last_4 AS ssn_last_4_masked,
  CAST(tenure AS INTEGER) AS customer_tenure_days,
  round(tenure / 365.0, 2) AS customer_tenure_years,
  coalesce(credit_score >= 750 AND annual_income >= 100000, false) AS is_high_value,
  CASE risk_rating WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 ELSE 4 END
    AS risk_category,
  CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
       WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_group,
  CASE WHEN annual_income < 30000 THEN 'Low' WHEN annual_income < 75000 THEN 'Medium'
       WHEN annual_income < 150000 THEN 'High' ELSE 'Very High' END AS income_bracket,
  TIMESTAMPTZ '2025-01-01 00:00:00+00' AS silver_updated_at
FROM c
WHERE email IS NOT NULL AND email LIKE '%@%' AND age BETWEEN 18 AND 100
