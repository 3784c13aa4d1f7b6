-- Confirmed custody volume per UTC day, currency and type, in exact decimals.
SELECT CAST(initiated_at AT TIME ZONE 'UTC' AS DATE) AS volume_day, currency, transaction_type,
  count(*)::BIGINT AS transaction_count,
  CAST(sum(amount) AS DECIMAL(38,18)) AS total_amount,
  CAST(sum(amount_usd) AS DECIMAL(28,2)) AS total_usd,
  CAST(sum(amount_usd) / count(amount_usd) AS DECIMAL(22,6)) AS avg_usd
FROM crypto_transactions WHERE status = 'CONFIRMED' GROUP BY ALL
