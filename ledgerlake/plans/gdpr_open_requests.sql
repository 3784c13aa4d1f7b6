-- Open data-subject requests by deadline with days left, overdue flag and priority.
WITH o AS (
  SELECT request_id, customer_id, request_type, gdpr_article, request_status, request_date,
    deadline_date,
    CAST(date_diff('day', DATE '2025-01-01', CAST(deadline_date AT TIME ZONE 'UTC' AS DATE))
         AS INTEGER) AS days_to_deadline,
    coalesce(TIMESTAMPTZ '2025-01-01 00:00:00+00' > deadline_date, false) AS is_overdue
  FROM privacy_requests WHERE request_status IN ('PENDING', 'IN_PROGRESS')
)
SELECT *, CASE WHEN is_overdue THEN 'OVERDUE' WHEN days_to_deadline <= 7 THEN 'URGENT'
               WHEN days_to_deadline <= 14 THEN 'ATTENTION_NEEDED' ELSE 'ON_TRACK' END
            AS priority
FROM o ORDER BY deadline_date NULLS LAST, request_id
