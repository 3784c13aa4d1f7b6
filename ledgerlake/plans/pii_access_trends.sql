-- PII reads of the week before as_of by hour, role and PII type.
WITH a AS (SELECT * FROM audit_log QUALIFY row_number() OVER (PARTITION BY audit_id) = 1),
p AS (
  SELECT * FROM a WHERE pii_accessed AND event_timestamp >= TIMESTAMPTZ '2024-12-25 00:00:00+00'
    AND event_timestamp < TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
SELECT 'hour' AS breakdown,
  strftime(date_trunc('hour', event_timestamp AT TIME ZONE 'UTC'), '%Y-%m-%d %H:00') AS value,
  count(*)::BIGINT AS access_count FROM p GROUP BY 2
UNION ALL
SELECT 'role', user_role, count(*)::BIGINT FROM p GROUP BY 2
UNION ALL
SELECT 'pii_type', CASE WHEN contains_ssn THEN 'SSN' WHEN contains_credit_card THEN 'CREDIT_CARD'
                        WHEN contains_account_number THEN 'ACCOUNT_NUMBER' ELSE 'OTHER_PII' END,
  count(*)::BIGINT FROM p GROUP BY 2
