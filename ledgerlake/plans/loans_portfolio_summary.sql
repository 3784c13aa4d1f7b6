-- Silver loan book by loan type and cleaned status.
WITH silver AS (
  SELECT * FROM loans
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY updated_at DESC NULLS LAST) = 1
), clean AS (
  SELECT *, CASE WHEN loan_status = 'In Default' THEN 'Default'
                 WHEN days_past_due > 90 THEN 'Serious Delinquency'
                 WHEN is_delinquent THEN 'Delinquent' ELSE loan_status END AS loan_status_clean
  FROM silver WHERE customer_id IS NOT NULL
)
SELECT loan_type, loan_status_clean, count(*)::BIGINT AS loan_count,
  sum(loan_amount) AS total_originated, sum(remaining_balance) AS total_outstanding,
  avg(interest_rate) AS avg_interest_rate, sum(total_paid) AS total_collected,
  count(*) FILTER (WHERE is_delinquent)::BIGINT AS delinquent_count,
  count(*) FILTER (WHERE is_default)::BIGINT AS default_count, avg(risk_score) AS avg_risk_score,
  round(100.0 * count(*) FILTER (WHERE is_delinquent) / count(*), 2) AS delinquency_rate,
  round(100.0 * count(*) FILTER (WHERE is_default) / count(*), 2) AS default_rate
FROM clean GROUP BY ALL
