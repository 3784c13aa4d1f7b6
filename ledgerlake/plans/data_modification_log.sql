WITH feed AS (
    SELECT DISTINCT ON (customer_id, _commit_version, _change_type) * FROM customer_cdc
),
texts AS (
    SELECT CAST(COLUMNS(*) AS VARCHAR) FROM feed WHERE _change_type LIKE 'update%'
),
cells AS (
    UNPIVOT texts
    ON COLUMNS(* EXCLUDE (customer_id, updated_at, _change_type, _commit_version,
                          _commit_timestamp))
    INTO NAME column_name VALUE value
),
sides AS (
    SELECT customer_id, CAST(_commit_version AS BIGINT) AS commit_version, column_name,
           max(value) FILTER (_change_type = 'update_preimage') AS old_value,
           max(value) FILTER (_change_type = 'update_postimage') AS new_value,
           column_name IN ('date_of_birth', 'account_open_date', 'kyc_verification_date',
                           'created_at') AS is_time
    FROM cells GROUP BY ALL
),
times AS (
    SELECT customer_id, _commit_version AS commit_version,
           max(_commit_timestamp) AS modification_timestamp
    FROM feed GROUP BY ALL
)
SELECT customer_id, _commit_version AS commit_version, upper(_change_type) AS operation_type,
       '*' AS column_name, NULL AS old_value, NULL AS new_value,
       _commit_timestamp AS modification_timestamp
FROM feed WHERE _change_type IN ('insert', 'delete')
UNION ALL
SELECT customer_id, commit_version, 'UPDATE', column_name,
       CASE WHEN is_time THEN left(old_value, 19) ELSE old_value END,
       CASE WHEN is_time THEN left(new_value, 19) ELSE new_value END, modification_timestamp
FROM sides JOIN times USING (customer_id, commit_version)
WHERE old_value IS DISTINCT FROM new_value
