-- Passed and failed rows per named rule of the five silver jobs, on deduplicated rows.
WITH c AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1
), a AS (
  SELECT * FROM accounts
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST) = 1
), t AS (
  SELECT * FROM bank_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) = 1
), l AS (
  SELECT * FROM loans
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY updated_at DESC NULLS LAST) = 1
), k AS (
  SELECT * FROM credit_cards
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY updated_at DESC NULLS LAST) = 1
), r AS (
  SELECT 'silver_customers' AS dataset, 'valid_email' AS rule, 'drop' AS action, count(*) AS n,
    count(*) FILTER (WHERE NOT coalesce(lower(trim(email)) LIKE '%@%', false)) AS f FROM c
  UNION ALL SELECT 'silver_customers', 'valid_age', 'drop', count(*),
    count(*) FILTER (WHERE NOT coalesce(age BETWEEN 18 AND 100, false)) FROM c
  UNION ALL SELECT 'silver_customers', 'valid_credit_score', 'warn', count(*),
    count(*) FILTER (WHERE NOT coalesce(credit_score BETWEEN 300 AND 850, false)) FROM c
  UNION ALL SELECT 'silver_accounts', 'valid_customer_id', 'drop', count(*),
    count(*) FILTER (WHERE customer_id IS NULL) FROM a
  UNION ALL SELECT 'silver_accounts', 'non_negative_balance', 'warn', count(*),
    count(*) FILTER (WHERE NOT coalesce(balance >= 0 OR account_status = 'Closed', false)) FROM a
  UNION ALL SELECT 'silver_accounts', 'valid_interest_rate', 'warn', count(*),
    count(*) FILTER (WHERE NOT coalesce(interest_rate BETWEEN 0 AND 20, false)) FROM a
  UNION ALL SELECT 'silver_transactions', 'valid_transaction_date', 'drop', count(*),
    count(*) FILTER (WHERE transaction_date IS NULL) FROM t
  UNION ALL SELECT 'silver_transactions', 'positive_amount', 'drop', count(*),
    count(*) FILTER (WHERE NOT coalesce(amount > 0, false)) FROM t
  UNION ALL SELECT 'silver_transactions', 'valid_fraud_score', 'warn', count(*),
    count(*) FILTER (WHERE NOT coalesce(fraud_score BETWEEN 0 AND 1, false)) FROM t
  UNION ALL SELECT 'silver_loans', 'valid_customer_id', 'drop', count(*),
    count(*) FILTER (WHERE customer_id IS NULL) FROM l
  UNION ALL SELECT 'silver_loans', 'valid_interest_rate', 'warn', count(*),
    count(*) FILTER (WHERE NOT coalesce(interest_rate BETWEEN 0 AND 30, false)) FROM l
  UNION ALL SELECT 'silver_loans', 'valid_amounts', 'warn', count(*),
    count(*) FILTER (WHERE NOT coalesce(loan_amount > 0 AND remaining_balance >= 0, false)) FROM l
  UNION ALL SELECT 'silver_credit_cards', 'valid_customer_id', 'drop', count(*),
    count(*) FILTER (WHERE customer_id IS NULL) FROM k
  UNION ALL SELECT 'silver_credit_cards', 'valid_utilization', 'warn', count(*),
    count(*) FILTER (WHERE NOT coalesce(utilization_percent BETWEEN 0 AND 100, false)) FROM k
  UNION ALL SELECT 'silver_credit_cards', 'positive_credit_limit', 'warn', count(*),
    count(*) FILTER (WHERE NOT coalesce(credit_limit > 0, false)) FROM k
)
SELECT dataset, rule, action, n::BIGINT AS rows_checked, (n - f)::BIGINT AS passed_rows,
  f::BIGINT AS failed_rows
FROM r
