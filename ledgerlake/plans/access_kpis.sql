-- Access KPIs over the 24 hours before as_of (audit rows counted once).
WITH a AS (SELECT * FROM audit_log QUALIFY row_number() OVER (PARTITION BY audit_id) = 1),
w AS (SELECT * FROM a WHERE event_timestamp >= TIMESTAMPTZ '2024-12-31 00:00:00+00'
                        AND event_timestamp < TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT 24 AS hours_covered,
  count(*) FILTER (WHERE pii_accessed)::BIGINT AS pii_reads,
  count(DISTINCT user_email) FILTER (WHERE pii_accessed)::BIGINT AS pii_users,
  avg(rows_returned) FILTER (WHERE pii_accessed) AS avg_pii_rows,
  count(*) FILTER (WHERE event_severity = 'CRITICAL')::BIGINT AS critical_events,
  count(*) FILTER (WHERE event_severity = 'HIGH')::BIGINT AS high_events,
  count(*) FILTER (WHERE NOT success)::BIGINT AS failed_events
FROM w
