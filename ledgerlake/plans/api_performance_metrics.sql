SELECT partner_id, CAST(request_timestamp AS DATE) AS request_day, count(*) AS total_requests,
       count(*) FILTER (success) AS successful_requests,
       count(*) FILTER (NOT success) AS failed_requests,
       avg(response_time_ms) AS avg_response_time_ms,
       max(response_time_ms) AS max_response_time_ms,
       quantile_cont(response_time_ms, 0.95) AS p95_response_time_ms
FROM (SELECT DISTINCT ON (log_id) * FROM api_usage_log)
GROUP BY ALL
