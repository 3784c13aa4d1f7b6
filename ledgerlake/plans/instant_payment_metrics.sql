-- Instant payments of the 30 days before as_of per UTC day and network
-- (redelivered copies counted once); p95 interpolates linearly.
WITH p AS (SELECT * FROM instant_payments QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT CAST(initiated_at AT TIME ZONE 'UTC' AS DATE) AS payment_day, payment_network,
  count(*)::BIGINT AS total_payments,
  count(*) FILTER (WHERE status = 'COMPLETED')::BIGINT AS completed,
  count(*) FILTER (WHERE status = 'REJECTED')::BIGINT AS rejected,
  count(*) FILTER (WHERE status = 'RETURNED')::BIGINT AS returned,
  count(*) FILTER (WHERE NOT fraud_check_passed)::BIGINT AS fraud_blocked,
  CAST(sum(amount) FILTER (WHERE status = 'COMPLETED') AS DECIMAL(28,2)) AS completed_volume,
  avg(total_processing_time_ms) AS avg_processing_ms,
  quantile_cont(total_processing_time_ms, 0.95) AS p95_processing_ms,
  max(total_processing_time_ms) AS max_processing_ms, avg(fraud_score) AS avg_fraud_score
FROM p
WHERE initiated_at >= TIMESTAMPTZ '2024-12-02 00:00:00+00'
  AND initiated_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY ALL
