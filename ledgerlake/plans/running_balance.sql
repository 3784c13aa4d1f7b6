-- Balance after each completed silver transaction: 0 plus cumulative credits minus debits
-- per account, ordered by time then id.
WITH s AS (
  SELECT * FROM bank_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) = 1
)
SELECT transaction_id, account_id, transaction_date, amount, is_debit,
  sum(CASE WHEN is_debit = false THEN amount WHEN is_debit = true THEN -amount ELSE 0 END)
    OVER (PARTITION BY account_id ORDER BY transaction_date, transaction_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_balance_after
FROM s WHERE transaction_date IS NOT NULL AND amount > 0 AND status = 'Completed'
