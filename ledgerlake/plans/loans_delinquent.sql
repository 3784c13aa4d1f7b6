-- Delinquent, defaulted or past-due silver loans graded by severity.
WITH s AS (
  SELECT * FROM loans
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY updated_at DESC NULLS LAST) = 1
)
SELECT *,
  CASE WHEN loan_status = 'In Default' THEN 'Default'
       WHEN days_past_due > 90 THEN 'Serious Delinquency'
       WHEN is_delinquent THEN 'Delinquent' ELSE loan_status END AS loan_status_clean,
  CASE WHEN days_past_due > 90 THEN 'Critical' WHEN days_past_due > 60 THEN 'Severe'
       WHEN days_past_due > 30 THEN 'Moderate' ELSE 'Minor' END AS severity
FROM s
WHERE customer_id IS NOT NULL
  AND (coalesce(is_delinquent, false) OR coalesce(is_default, false)
       OR coalesce(days_past_due > 0, false))
