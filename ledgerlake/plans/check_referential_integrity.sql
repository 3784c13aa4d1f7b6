-- Child key values with no parent row, per relation.
WITH rel AS (
  SELECT 'accounts.customer_id' AS relation, customer_id AS k FROM accounts
  UNION ALL SELECT 'bank_transactions.customer_id', customer_id FROM bank_transactions
  UNION ALL SELECT 'bank_transactions.account_id', account_id FROM bank_transactions
  UNION ALL SELECT 'loans.customer_id', customer_id FROM loans
  UNION ALL SELECT 'credit_cards.customer_id', customer_id FROM credit_cards
  UNION ALL SELECT 'privacy_requests.customer_id', customer_id FROM privacy_requests
)
SELECT relation, k AS orphan_key, count(*)::BIGINT AS orphan_rows
FROM rel
WHERE k IS NOT NULL
  AND NOT (relation LIKE '%.customer_id' AND k IN (SELECT customer_id FROM customers))
  AND NOT (relation = 'bank_transactions.account_id' AND k IN (SELECT account_id FROM accounts))
GROUP BY ALL
