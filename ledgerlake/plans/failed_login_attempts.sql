-- Failed authentications of the 7 days before as_of, riskiest first.
SELECT auth_id, event_timestamp, user_email, event_type, failure_reason, ip_address, country,
  failed_attempts_count, risk_score
FROM auth_log
WHERE NOT success AND event_timestamp >= TIMESTAMPTZ '2024-12-25 00:00:00+00'
  AND event_timestamp < TIMESTAMPTZ '2025-01-01 00:00:00+00'
ORDER BY risk_score DESC NULLS LAST, event_timestamp DESC, auth_id
