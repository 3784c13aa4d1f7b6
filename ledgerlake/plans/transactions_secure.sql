-- Silver transactions a customer-service agent may see: non-fraud rows of the last 90 days.
WITH s AS (
  SELECT * FROM bank_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) = 1
)
SELECT * FROM s
WHERE transaction_date IS NOT NULL AND amount > 0 AND is_fraud = false
  AND transaction_date >= TIMESTAMPTZ '2024-10-03 00:00:00+00'
