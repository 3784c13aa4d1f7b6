WITH kinds(column_name, pii_type) AS (VALUES
    ('ssn_last_4', 'SSN'), ('email', 'EMAIL'), ('phone', 'PHONE'), ('address', 'ADDRESS'),
    ('first_name', 'NAME'), ('last_name', 'NAME'), ('full_name', 'NAME'), ('date_of_birth', 'DOB'),
    ('account_number', 'ACCOUNT_NUMBER'), ('card_number', 'CREDIT_CARD')
),
reads AS (
    SELECT DISTINCT audit_id, event_timestamp, user_email, user_role, table_name, rows_returned,
           lower(unnest(column_names)) AS column_name
    FROM audit_log WHERE pii_accessed
)
SELECT audit_id, event_timestamp AS access_timestamp, user_email, user_role, table_name,
       column_name, pii_type, rows_returned AS record_count,
       'LEGITIMATE_INTEREST' AS gdpr_lawful_basis, false AS data_subject_notified
FROM reads JOIN kinds USING (column_name)
