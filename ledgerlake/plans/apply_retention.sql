-- Audit rows kept 2555 days and authentication rows 365 days before as_of.
SELECT 'audit_log' AS log_name, audit_id AS event_id, event_timestamp,
  coalesce(event_timestamp >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 2555 DAY, false)
    AS kept
FROM (SELECT * FROM audit_log QUALIFY row_number() OVER (PARTITION BY audit_id) = 1)
UNION ALL
SELECT 'auth_log', auth_id, event_timestamp,
  coalesce(event_timestamp >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 365 DAY, false)
FROM auth_log
