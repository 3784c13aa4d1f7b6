-- Data-subject requests by type as of 2025-01-01.
SELECT request_type, count(*)::BIGINT AS total_requests,
  count(*) FILTER (WHERE request_status = 'COMPLETED')::BIGINT AS completed,
  count(*) FILTER (WHERE request_status = 'PENDING')::BIGINT AS pending,
  count(*) FILTER (WHERE TIMESTAMPTZ '2025-01-01 00:00:00+00' > deadline_date
                     AND request_status <> 'COMPLETED')::BIGINT AS overdue,
  avg(date_diff('day', CAST(request_date AT TIME ZONE 'UTC' AS DATE),
                CAST(processing_completed_date AT TIME ZONE 'UTC' AS DATE)))
    FILTER (WHERE request_status = 'COMPLETED' AND processing_completed_date IS NOT NULL)
    AS avg_days_to_complete,
  max(deadline_date) AS next_deadline
FROM privacy_requests GROUP BY request_type
