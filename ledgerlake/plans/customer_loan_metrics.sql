-- Per-customer rollup of silver loans.
WITH s AS (
  SELECT * FROM loans
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY updated_at DESC NULLS LAST) = 1
)
SELECT customer_id, count(*)::BIGINT AS total_loans, sum(loan_amount) AS total_loan_amount,
  sum(remaining_balance) AS total_loan_balance, sum(monthly_payment) AS total_monthly_loan_payment,
  count(*) FILTER (WHERE loan_status = 'Active')::BIGINT AS active_loans,
  count(*) FILTER (WHERE is_delinquent)::BIGINT AS delinquent_loans,
  count(*) FILTER (WHERE is_default)::BIGINT AS defaulted_loans,
  avg(risk_score) AS avg_loan_risk_score, max(days_past_due) AS max_days_past_due,
  list_sort(list(loan_type) FILTER (WHERE loan_type IS NOT NULL)) AS loan_types_list
FROM s WHERE customer_id IS NOT NULL GROUP BY customer_id
