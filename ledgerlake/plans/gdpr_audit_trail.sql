-- The latest 50 erasure, access-request and rectification audit events.
WITH a AS (SELECT * FROM audit_log QUALIFY row_number() OVER (PARTITION BY audit_id) = 1)
SELECT CAST(row_number() OVER (ORDER BY event_timestamp DESC, audit_id DESC) AS INTEGER) AS rank,
  audit_id, event_timestamp, user_email, event_type, table_name, success, query_text
FROM a WHERE event_type IN ('GDPR_ERASURE', 'GDPR_ACCESS_REQUEST', 'GDPR_RECTIFICATION')
ORDER BY event_timestamp DESC, audit_id DESC LIMIT 50
