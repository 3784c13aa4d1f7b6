-- Daily totals by transaction type over the 30 days before as_of.
WITH silver AS (
  SELECT * FROM bank_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) = 1
)
SELECT CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS txn_day, transaction_type,
  count(*)::BIGINT AS transaction_count, sum(amount) AS total_amount, avg(amount) AS avg_amount,
  count(*) FILTER (WHERE is_fraud)::BIGINT AS fraud_count
FROM silver
WHERE transaction_date IS NOT NULL AND amount > 0
  AND transaction_date >= TIMESTAMPTZ '2024-12-02 00:00:00+00'
  AND transaction_date < TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY ALL
