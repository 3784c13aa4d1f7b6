-- Each distinct request email resolved to the lowest-id silver customer holding it.
WITH s AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1
), c AS (
  SELECT customer_id, concat_ws(' ', first_name, last_name) AS full_name, lower(trim(email)) AS email,
    regexp_replace(phone, '[^0-9+]', '', 'g') AS phone, customer_segment, credit_score
  FROM s WHERE lower(trim(email)) LIKE '%@%' AND age BETWEEN 18 AND 100
), best AS (
  SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY email ORDER BY customer_id) = 1
), e AS (
  SELECT DISTINCT lower(trim(customer_email)) AS lookup_email FROM privacy_requests
  WHERE customer_email IS NOT NULL
)
SELECT e.lookup_email, b.customer_id, b.full_name, b.phone, b.customer_segment, b.credit_score
FROM e LEFT JOIN best b ON b.email = e.lookup_email
