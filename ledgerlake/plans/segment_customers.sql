-- Risk rating and segment recomputed from score and tenure for silver customers.
WITH s AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1
), c AS (
  SELECT *, date_diff('day', CAST(account_open_date AT TIME ZONE 'UTC' AS DATE), DATE '2025-01-01')
              / 365.0 AS tenure_years
  FROM s WHERE lower(trim(email)) LIKE '%@%' AND age BETWEEN 18 AND 100
)
SELECT customer_id, credit_score, tenure_years,
  CASE WHEN credit_score >= 750 THEN 'Low' WHEN credit_score >= 650 THEN 'Medium' ELSE 'High' END
    AS derived_risk_rating,
  CASE WHEN credit_score >= 750 AND tenure_years >= 5 THEN 'Premium'
       WHEN credit_score >= 700 AND tenure_years >= 3 THEN 'Gold'
       WHEN credit_score >= 650 THEN 'Silver' WHEN credit_score >= 600 THEN 'Bronze'
       ELSE 'Basic' END AS derived_segment,
  risk_rating, customer_segment
FROM c
