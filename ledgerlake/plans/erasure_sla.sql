-- Erasure service level: outcomes, whole days taken and the 30-day share.
WITH e AS (
  SELECT *, floor((epoch(processing_completed_date) - epoch(request_date)) / 86400) AS d
  FROM privacy_requests WHERE request_type = 'ERASURE'
), s AS (
  SELECT count(*)::BIGINT AS total_requests,
    count(*) FILTER (WHERE request_status = 'COMPLETED')::BIGINT AS completed,
    count(*) FILTER (WHERE request_status = 'REJECTED')::BIGINT AS rejected,
    count(*) FILTER (WHERE request_status IN ('PENDING', 'IN_PROGRESS'))::BIGINT AS open,
    avg(d) FILTER (WHERE request_status = 'COMPLETED' AND processing_completed_date IS NOT NULL)
      AS avg_days_taken,
    count(*) FILTER (WHERE request_status = 'COMPLETED' AND processing_completed_date IS NOT NULL
                       AND d <= 30) AS within
  FROM e
)
SELECT total_requests, completed, rejected, open, avg_days_taken,
  CASE WHEN completed > 0 THEN 100.0 * within / completed END AS within_30_days_pct,
  CASE WHEN completed > 0 AND 100.0 * within / completed >= 95 THEN 'EXCELLENT'
       WHEN completed > 0 AND 100.0 * within / completed >= 80 THEN 'ACCEPTABLE'
       ELSE 'AT_RISK' END AS sla_band,
  CASE WHEN total_requests > 0 THEN 100.0 * completed / total_requests END AS completion_rate,
  CASE WHEN total_requests > 0 THEN 100.0 * rejected / total_requests END AS rejection_rate
FROM s
