-- The five fixed products with the number of silver accounts, loans and cards of each type.
WITH p(product_id, product_name, product_type, product_category, interest_rate_min,
       interest_rate_max, minimum_balance, monthly_fee) AS (VALUES
  ('PROD-001', 'Basic Checking', 'Checking', 'Deposit Account', 0.0, 0.1, 0.0, 5.0),
  ('PROD-002', 'Premium Checking', 'Checking', 'Deposit Account', 0.1, 0.5, 1000.0, 0.0),
  ('PROD-003', 'Savings Account', 'Savings', 'Deposit Account', 0.5, 2.0, 100.0, 0.0),
  ('PROD-004', 'Personal Loan', 'Personal Loan', 'Lending', 5.0, 18.0, 0.0, 0.0),
  ('PROD-005', 'Credit Card - Standard', 'Credit Card', 'Credit', 15.0, 25.0, 0.0, 0.0)
), a AS (
  SELECT account_type AS product_type FROM accounts WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST) = 1
), l AS (
  SELECT loan_type AS product_type FROM loans WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY updated_at DESC NULLS LAST) = 1
), k AS (
  SELECT 'Credit Card' AS product_type FROM credit_cards WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY updated_at DESC NULLS LAST) = 1
), h AS (
  SELECT product_type, count(*) AS n FROM (SELECT * FROM a UNION ALL SELECT * FROM l
                                           UNION ALL SELECT * FROM k) GROUP BY product_type
)
SELECT p.*, coalesce(h.n, 0)::BIGINT AS holdings_of_type,
  TIMESTAMPTZ '2025-01-01 00:00:00+00' AS effective_from, CAST(NULL AS TIMESTAMPTZ) AS effective_to,
  true AS is_current
FROM p LEFT JOIN h USING (product_type)
