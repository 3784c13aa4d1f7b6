-- Completed, non-fraud silver transactions per customer, account and UTC day.
WITH silver AS (
  SELECT * FROM bank_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) = 1
)
SELECT customer_id, account_id,
  CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS transaction_date_only,
  count(*)::BIGINT AS transaction_count, sum(amount) AS total_amount, avg(amount) AS avg_amount,
  max(amount) AS max_amount,
  coalesce(sum(amount) FILTER (WHERE is_debit), 0) AS total_debits,
  coalesce(sum(amount) FILTER (WHERE NOT is_debit), 0) AS total_credits,
  count(*) FILTER (WHERE is_international)::BIGINT AS international_count,
  coalesce(sum(amount) FILTER (WHERE NOT is_debit), 0)
    - coalesce(sum(amount) FILTER (WHERE is_debit), 0) AS net_flow
FROM silver
WHERE transaction_date IS NOT NULL AND amount > 0 AND status = 'Completed' AND NOT is_fraud
GROUP BY ALL
