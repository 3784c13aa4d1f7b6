-- PII reads per UTC day and role over the 7 days before as_of.
WITH a AS (SELECT * FROM audit_log QUALIFY row_number() OVER (PARTITION BY audit_id) = 1)
SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS access_date, user_role,
  count(*)::BIGINT AS access_count, count(DISTINCT user_email)::BIGINT AS unique_users,
  sum(rows_returned)::BIGINT AS total_rows,
  count(*) FILTER (WHERE contains_ssn)::BIGINT AS ssn_access_count,
  count(*) FILTER (WHERE contains_credit_card)::BIGINT AS credit_card_access_count,
  count(*) FILTER (WHERE contains_account_number)::BIGINT AS account_number_access_count
FROM a
WHERE pii_accessed AND event_timestamp >= TIMESTAMPTZ '2024-12-25 00:00:00+00'
  AND event_timestamp < TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY ALL
