-- Live view of instant payments initiated before as_of (copies counted once).
WITH p AS (
  SELECT * FROM instant_payments QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1
), q AS (
  SELECT *, initiated_at >= TIMESTAMPTZ '2024-12-31 23:00:00+00' AS last_hour
  FROM p WHERE initiated_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
SELECT count(*) FILTER (WHERE status IN ('INITIATED', 'VALIDATED', 'SUBMITTED', 'PENDING'))::BIGINT
    AS in_flight_count,
  CAST(coalesce(sum(amount) FILTER (WHERE status IN ('INITIATED', 'VALIDATED', 'SUBMITTED',
                                                     'PENDING')), 0) AS DECIMAL(28,2))
    AS in_flight_amount,
  count(*) FILTER (WHERE last_hour)::BIGINT AS last_hour_count,
  CAST(coalesce(sum(amount) FILTER (WHERE last_hour), 0) AS DECIMAL(28,2)) AS last_hour_volume,
  avg(total_processing_time_ms) FILTER (WHERE last_hour) AS last_hour_avg_ms,
  CASE WHEN count(*) FILTER (WHERE last_hour) > 0
       THEN 100.0 * count(*) FILTER (WHERE last_hour AND status = 'COMPLETED')
            / count(*) FILTER (WHERE last_hour) END AS last_hour_success_pct,
  count(*) FILTER (WHERE last_hour AND NOT fraud_check_passed)::BIGINT AS last_hour_fraud_blocked,
  max(completed_at) FILTER (WHERE completed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')
    AS latest_completion
FROM q
