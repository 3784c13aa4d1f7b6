-- Size of the type-2 customer history: a new version whenever a tracked attribute
-- differs from the previous distinct extract of the customer.
WITH s AS (
  SELECT DISTINCT ON (customer_id, updated_at) customer_id, updated_at, email, phone, address,
    city, state, zip_code, credit_score, customer_segment, employment_status, annual_income,
    account_status
  FROM customers
), l AS (
  SELECT *, lag(struct_pack(email, phone, address, city, state, zip_code, credit_score,
                            customer_segment, employment_status, annual_income, account_status))
              OVER (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST) AS prev,
    row_number() OVER (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST) AS rn
  FROM s
), v AS (
  SELECT customer_id FROM l
  WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack(email, phone, address, city, state, zip_code,
                                                   credit_score, customer_segment,
                                                   employment_status, annual_income,
                                                   account_status)
), k AS (SELECT customer_id, count(*) AS n FROM v GROUP BY customer_id)
SELECT sum(n)::BIGINT AS total_records, count(*)::BIGINT AS current_records,
  (sum(n) - count(*))::BIGINT AS historical_records,
  count(*) FILTER (WHERE n > 1)::BIGINT AS customers_with_history,
  count(*)::BIGINT AS distinct_customers
FROM k
