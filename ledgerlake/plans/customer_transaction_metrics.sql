-- Per-customer rollup of silver transactions since midnight 90 days before as_of.
WITH silver AS (
  SELECT * FROM bank_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) = 1
), recent AS (
  SELECT * FROM silver WHERE transaction_date IS NOT NULL AND amount > 0
    AND transaction_date >= TIMESTAMPTZ '2024-10-03 00:00:00+00'
)
SELECT customer_id, count(*)::BIGINT AS transactions_90d, sum(amount) AS transaction_volume_90d,
  avg(amount) AS avg_transaction_amount, max(amount) AS max_transaction_amount,
  count(*) FILTER (WHERE is_international)::BIGINT AS international_transactions,
  count(*) FILTER (WHERE is_fraud)::BIGINT AS fraud_incidents,
  avg(fraud_score) AS avg_fraud_score,
  count(DISTINCT merchant_category)::BIGINT AS unique_merchant_categories,
  coalesce(sum(amount) FILTER (WHERE is_debit), 0) AS total_debits_90d,
  coalesce(sum(amount) FILTER (WHERE NOT is_debit), 0) AS total_credits_90d,
  coalesce(sum(amount) FILTER (WHERE NOT is_debit), 0)
    - coalesce(sum(amount) FILTER (WHERE is_debit), 0) AS net_flow_90d
FROM recent GROUP BY customer_id
