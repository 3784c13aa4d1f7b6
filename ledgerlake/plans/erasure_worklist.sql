-- Erasure requests newest first with the overdue flag as of 2025-01-01.
SELECT request_id, customer_id, customer_email, request_status, request_date, deadline_date,
  coalesce(TIMESTAMPTZ '2025-01-01 00:00:00+00' > deadline_date
           AND request_status <> 'COMPLETED', false) AS is_overdue
FROM privacy_requests WHERE request_type = 'ERASURE'
ORDER BY request_date DESC, request_id DESC
