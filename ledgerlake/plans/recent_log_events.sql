-- Audit events of the 24 hours before as_of and the latest 100 suspicious logins.
WITH a AS (SELECT * FROM audit_log QUALIFY row_number() OVER (PARTITION BY audit_id) = 1)
SELECT 'audit' AS source, audit_id AS event_id, event_timestamp, user_email, event_type, success
FROM a WHERE event_timestamp >= TIMESTAMPTZ '2024-12-31 00:00:00+00'
  AND event_timestamp < TIMESTAMPTZ '2025-01-01 00:00:00+00'
UNION ALL
SELECT * FROM (
  SELECT 'auth_suspicious', auth_id, event_timestamp, user_email, event_type, success
  FROM auth_log WHERE is_suspicious AND event_timestamp < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  ORDER BY event_timestamp DESC, auth_id DESC LIMIT 100
)
