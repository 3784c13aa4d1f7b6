-- Per erasure subject: customer versions, account versions and silver transaction rows.
WITH subj AS (
  SELECT DISTINCT customer_id FROM privacy_requests
  WHERE request_type = 'ERASURE' AND customer_id IS NOT NULL
), cs AS (
  SELECT DISTINCT ON (customer_id, updated_at) * FROM customers
), cv AS (
  SELECT customer_id,
    row_number() OVER w AS rn,
    lag(struct_pack(email, phone, address, city, state, zip_code, credit_score, customer_segment,
                    employment_status, annual_income, account_status)) OVER w AS prev,
    struct_pack(email, phone, address, city, state, zip_code, credit_score, customer_segment,
                employment_status, annual_income, account_status) AS cur
  FROM cs WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST)
), cc AS (
  SELECT customer_id, count(*) AS customer_versions FROM cv
  WHERE rn = 1 OR prev IS DISTINCT FROM cur GROUP BY customer_id
), acs AS (
  SELECT DISTINCT ON (account_id, updated_at) * FROM accounts
), av AS (
  SELECT customer_id, row_number() OVER w AS rn,
    lag(struct_pack(account_status, balance, interest_rate, overdraft_protection)) OVER w AS prev,
    struct_pack(account_status, balance, interest_rate, overdraft_protection) AS cur
  FROM acs WINDOW w AS (PARTITION BY account_id ORDER BY updated_at NULLS FIRST)
), ac AS (
  SELECT customer_id, count(*) AS account_versions FROM av
  WHERE rn = 1 OR prev IS DISTINCT FROM cur GROUP BY customer_id
), t AS (
  SELECT * FROM bank_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) = 1
), tc AS (
  SELECT customer_id, count(*) AS transaction_rows FROM t
  WHERE transaction_date IS NOT NULL AND amount > 0 GROUP BY customer_id
)
SELECT subj.customer_id, coalesce(customer_versions, 0)::BIGINT AS customer_versions,
  coalesce(account_versions, 0)::BIGINT AS account_versions,
  coalesce(transaction_rows, 0)::BIGINT AS transaction_rows
FROM subj LEFT JOIN cc USING (customer_id) LEFT JOIN ac USING (customer_id)
  LEFT JOIN tc USING (customer_id)
