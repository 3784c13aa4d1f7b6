-- Users over the hourly query, row or table limits (audit rows counted once).
WITH a AS (SELECT * FROM audit_log QUALIFY row_number() OVER (PARTITION BY audit_id) = 1),
g AS (
  SELECT user_email, date_trunc('hour', event_timestamp AT TIME ZONE 'UTC') AS hour_start,
    count(*)::BIGINT AS query_count,
    sum(coalesce(rows_returned, 0))::BIGINT AS total_rows,
    count(DISTINCT table_name)::BIGINT AS distinct_tables
  FROM a GROUP BY ALL
)
SELECT user_email, hour_start AT TIME ZONE 'UTC' AS hour_start, query_count, total_rows,
  distinct_tables,
  concat_ws(', ', CASE WHEN query_count > 100 THEN 'QUERY_VOLUME' END,
            CASE WHEN total_rows > 100000 THEN 'ROW_VOLUME' END,
            CASE WHEN distinct_tables > 20 THEN 'TABLE_BREADTH' END) AS reasons,
  'ANOMALY_DETECTED' AS event_type, 'HIGH' AS event_severity
FROM g WHERE query_count > 100 OR total_rows > 100000 OR distinct_tables > 20
