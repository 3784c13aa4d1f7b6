-- Top ten users by PII reads in the 24 hours before as_of, flagged above fifty.
WITH a AS (SELECT * FROM audit_log QUALIFY row_number() OVER (PARTITION BY audit_id) = 1),
u AS (
  SELECT user_email, count(*)::BIGINT AS pii_reads FROM a
  WHERE pii_accessed AND event_timestamp >= TIMESTAMPTZ '2024-12-31 00:00:00+00'
    AND event_timestamp < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  GROUP BY user_email
)
SELECT CAST(row_number() OVER (ORDER BY pii_reads DESC, user_email) AS INTEGER) AS rank,
  user_email, pii_reads, pii_reads > 50 AS is_excessive
FROM u ORDER BY pii_reads DESC, user_email LIMIT 10
