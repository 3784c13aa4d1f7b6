-- PII reads of the 30 days before as_of, typed by the most sensitive data touched.
WITH a AS (SELECT * FROM audit_log QUALIFY row_number() OVER (PARTITION BY audit_id) = 1)
SELECT audit_id, event_timestamp, user_email, user_role, table_name, column_names,
  CASE WHEN contains_ssn THEN 'SSN' WHEN contains_credit_card THEN 'CREDIT_CARD'
       WHEN contains_account_number THEN 'ACCOUNT_NUMBER' ELSE 'OTHER_PII' END AS pii_type
FROM a
WHERE pii_accessed AND event_timestamp >= TIMESTAMPTZ '2024-12-02 00:00:00+00'
  AND event_timestamp < TIMESTAMPTZ '2025-01-01 00:00:00+00'
