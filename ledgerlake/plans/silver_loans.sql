-- Silver loans: newest extract per id, ageing in fractional months (whole when the day of
-- month matches or both are month ends, else days/31 with time of day, 8 places), bands.
WITH s AS (
  SELECT * FROM loans
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY updated_at DESC NULLS LAST) = 1
), m AS (
  SELECT *, origination_date AT TIME ZONE 'UTC' AS o, maturity_date AT TIME ZONE 'UTC' AS mt,
    TIMESTAMP '2025-01-01 00:00:00' AS n
  FROM s WHERE customer_id IS NOT NULL
), d AS (
  SELECT *,
    CASE WHEN o IS NULL THEN 0.0
         WHEN day(n) = day(o) OR (day(n) = day(last_day(n)) AND day(o) = day(last_day(o)))
           THEN CAST((year(n) * 12 + month(n)) - (year(o) * 12 + month(o)) AS DOUBLE)
         ELSE floor(((year(n) * 12 + month(n)) - (year(o) * 12 + month(o))
                     + ((day(n) - day(o)) * 86400
                        + floor(epoch(n) - epoch(date_trunc('day', n)))
                        - floor(epoch(o) - epoch(date_trunc('day', o)))) / 2678400.0) * 1e8 + 0.5)
              / 1e8 END AS loan_age_months,
    CASE WHEN mt IS NULL THEN 0.0
         WHEN day(mt) = day(n) OR (day(mt) = day(last_day(mt)) AND day(n) = day(last_day(n)))
           THEN CAST((year(mt) * 12 + month(mt)) - (year(n) * 12 + month(n)) AS DOUBLE)
         ELSE floor(((year(mt) * 12 + month(mt)) - (year(n) * 12 + month(n))
                     + ((day(mt) - day(n)) * 86400
                        + floor(epoch(mt) - epoch(date_trunc('day', mt)))
                        - floor(epoch(n) - epoch(date_trunc('day', n)))) / 2678400.0) * 1e8 + 0.5)
              / 1e8 END AS months_remaining
  FROM m
)
SELECT loan_id, customer_id, loan_type, loan_purpose, loan_amount, interest_rate, term_months,
  monthly_payment, remaining_balance, total_paid, application_date, approval_date,
  origination_date, maturity_date, first_payment_date, next_payment_date, last_payment_date,
  loan_status, approval_status, denial_reason, risk_score, collateral_type, collateral_value,
  loan_to_value_ratio, debt_to_income_ratio, payments_made, missed_payments, days_past_due,
  is_delinquent, is_default, payment_frequency, auto_pay_enabled, underwriter_id, branch_id,
  created_at, updated_at, loan_age_months, months_remaining,
  CASE WHEN loan_amount > 0
       THEN round(total_paid::DECIMAL(38,10) * 10000 / loan_amount) / 100
       ELSE 0 END AS percent_paid,
  CASE WHEN missed_payments = 0 THEN 'Excellent' WHEN missed_payments <= 1 THEN 'Good'
       WHEN missed_payments <= 3 THEN 'Fair' ELSE 'Poor' END AS payment_performance,
  CASE WHEN days_past_due = 0 THEN 'Current' WHEN days_past_due <= 30 THEN '30 Days'
       WHEN days_past_due <= 60 THEN '60 Days' WHEN days_past_due <= 90 THEN '90 Days'
       WHEN days_past_due > 90 THEN '90+ Days' ELSE 'Current' END AS delinquency_status,
  CASE WHEN is_default OR days_past_due > 120 THEN 'High'
       WHEN is_delinquent OR missed_payments >= 2 OR risk_score < 600 THEN 'Medium'
       ELSE 'Low' END AS default_risk_category,
  CASE WHEN loan_status = 'In Default' THEN 'Default'
       WHEN days_past_due > 90 THEN 'Serious Delinquency'
       WHEN is_delinquent THEN 'Delinquent' ELSE loan_status END AS loan_status_clean,
  CASE WHEN remaining_balance > 0 AND monthly_payment > 0
       THEN CAST(DATE '2025-01-01' + to_months(CAST(trunc(remaining_balance / monthly_payment)
                                                     AS INTEGER)) AS DATE) END
    AS estimated_payoff_date,
  coalesce(missed_payments >= 2 OR days_past_due > 30 OR debt_to_income_ratio > 0.43, false)
    AS is_at_risk,
  CASE WHEN loan_to_value_ratio > 0.9 THEN 'High' WHEN loan_to_value_ratio > 0.8 THEN 'Medium'
       ELSE 'Low' END AS ltv_category,
  TIMESTAMPTZ '2025-01-01 00:00:00+00' AS silver_updated_at
FROM d
