-- Silver customers without an in-progress or completed restriction or objection.
WITH s AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1
), c AS (
  SELECT customer_id, concat_ws(' ', first_name, last_name) AS full_name,
    lower(trim(email)) AS email, customer_segment, marketing_opt_in
  FROM s WHERE lower(trim(email)) LIKE '%@%' AND age BETWEEN 18 AND 100
)
SELECT * FROM c WHERE customer_id NOT IN (
  SELECT customer_id FROM privacy_requests
  WHERE request_type IN ('RESTRICTION', 'OBJECT') AND request_status IN ('IN_PROGRESS', 'COMPLETED')
    AND customer_id IS NOT NULL)
