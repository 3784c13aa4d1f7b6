-- Email pattern check and 3-3-4 phone formatting of silver customers.
WITH s AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1
), c AS (
  SELECT customer_id, lower(trim(email)) AS email, regexp_replace(phone, '[^0-9+]', '', 'g') AS phone
  FROM s WHERE lower(trim(email)) LIKE '%@%' AND age BETWEEN 18 AND 100
), d AS (
  SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS raw_digits FROM c
), e AS (
  SELECT *, CASE WHEN length(raw_digits) = 11 AND starts_with(raw_digits, '1')
                 THEN substr(raw_digits, 2, 10) ELSE raw_digits END AS phone_digits
  FROM d
)
SELECT customer_id, email,
  coalesce(regexp_full_match(trim(email), '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), false)
    AS email_valid,
  phone, phone_digits,
  CASE WHEN phone IS NULL THEN '000-000-0000'
       WHEN length(phone_digits) = 10 THEN substr(phone_digits, 1, 3) || '-' ||
            substr(phone_digits, 4, 3) || '-' || substr(phone_digits, 7, 4) END AS phone_formatted
FROM e
