WITH calls AS (SELECT DISTINCT ON (log_id) * FROM api_usage_log),
periods AS (
    SELECT partner_id, 'MINUTE' AS period, 100 AS allowed, status_code,
           date_trunc('minute', request_timestamp) AS period_start
    FROM calls
    UNION ALL
    SELECT partner_id, 'DAY', 10000, status_code, date_trunc('day', request_timestamp) FROM calls
)
SELECT partner_id, period, period_start, count(*) AS request_count,
       count(*) - allowed AS excess_requests,
       count(*) FILTER (status_code = 429) AS refused_requests
FROM periods
GROUP BY partner_id, period, period_start, allowed
HAVING count(*) > allowed
