-- Silver transactions that are confirmed fraud, high-score, high-velocity or large abroad.
WITH d AS (
  SELECT * FROM bank_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) = 1
), v AS (
  SELECT *, CASE WHEN transaction_date IS NOT NULL THEN count(*) OVER w END AS transactions_24h
  FROM (SELECT *, floor(epoch(transaction_date))::BIGINT AS s FROM d)
  WINDOW w AS (PARTITION BY customer_id ORDER BY s RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW)
), f AS (
  SELECT * EXCLUDE (s), coalesce(transactions_24h > 20, false) AS has_high_velocity
  FROM v WHERE transaction_date IS NOT NULL AND amount > 0
)
SELECT *, CASE WHEN coalesce(is_fraud, false) THEN 'Confirmed Fraud'
               WHEN coalesce(fraud_score > 0.7, false) THEN 'High Fraud Score'
               WHEN has_high_velocity THEN 'High Transaction Velocity'
               ELSE 'Large International Transaction' END AS fraud_reason
FROM f
WHERE coalesce(is_fraud, false) OR coalesce(fraud_score > 0.7, false) OR has_high_velocity
   OR coalesce(is_international AND amount > 2000, false)
