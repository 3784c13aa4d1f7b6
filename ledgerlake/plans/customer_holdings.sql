-- Every customer's accounts by balance, Active cards and Active or Delinquent loans.
WITH a AS (
  SELECT * FROM accounts WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST) = 1
), k AS (
  SELECT * FROM credit_cards WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY updated_at DESC NULLS LAST) = 1
), l AS (
  SELECT * FROM loans WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY updated_at DESC NULLS LAST) = 1
), p AS (
  SELECT customer_id, 'account' AS product_kind, account_id AS product_id,
    account_type AS product_type, account_status AS status, balance AS amount FROM a
  UNION ALL
  SELECT customer_id, 'card', card_id, card_type, card_status, current_balance FROM k
  WHERE card_status = 'Active'
  UNION ALL
  SELECT customer_id, 'loan', loan_id, loan_type, loan_status, remaining_balance FROM l
  WHERE loan_status IN ('Active', 'Delinquent')
)
SELECT *, CAST(row_number() OVER (
    PARTITION BY customer_id, product_kind
    ORDER BY CASE WHEN product_kind = 'account' THEN amount END DESC NULLS LAST, product_id)
  AS INTEGER) AS position
FROM p
