-- Share of bronze rows that reach silver per core entity.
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
  SELECT 'customers' AS entity, (SELECT count(*) FROM customers) AS bronze_rows,
    (SELECT count(*) FROM c WHERE lower(trim(email)) LIKE '%@%' AND age BETWEEN 18 AND 100)
      AS silver_rows
  UNION ALL SELECT 'accounts', (SELECT count(*) FROM accounts),
    (SELECT count(*) FROM a WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'bank_transactions', (SELECT count(*) FROM bank_transactions),
    (SELECT count(*) FROM t WHERE transaction_date IS NOT NULL AND amount > 0)
  UNION ALL SELECT 'loans', (SELECT count(*) FROM loans),
    (SELECT count(*) FROM l WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'credit_cards', (SELECT count(*) FROM credit_cards),
    (SELECT count(*) FROM k WHERE customer_id IS NOT NULL)
)
SELECT entity, bronze_rows::BIGINT AS bronze_rows, silver_rows::BIGINT AS silver_rows,
  CASE WHEN bronze_rows > 0 THEN 100.0 * silver_rows / bronze_rows ELSE 0 END AS coverage_pct,
  CASE WHEN bronze_rows > 0 THEN 100.0 * silver_rows / bronze_rows ELSE 0 END >= 95
    AS is_acceptable
FROM r
