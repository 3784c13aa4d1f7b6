-- Per account, customer and active UTC day: activity and balance range.
WITH s AS (
  SELECT * FROM bank_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) = 1
), g AS (
  SELECT account_id, customer_id,
    CAST(strftime(transaction_date AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_key,
    count(*) FILTER (WHERE NOT is_debit)::BIGINT AS deposit_count,
    count(*) FILTER (WHERE is_debit)::BIGINT AS withdrawal_count,
    count(*)::BIGINT AS transaction_count,
    coalesce(sum(amount) FILTER (WHERE NOT is_debit), 0) AS total_deposits,
    coalesce(sum(amount) FILTER (WHERE is_debit), 0) AS total_withdrawals,
    min(balance_after) AS min_balance, max(balance_after) AS max_balance,
    avg(balance_after) AS avg_balance,
    arg_max_null(balance_after, (transaction_date, transaction_id)) AS ending_balance
  FROM s WHERE transaction_date IS NOT NULL AND amount > 0 GROUP BY ALL
)
SELECT *, ending_balance - total_deposits + total_withdrawals AS beginning_balance,
  min_balance < 0 AS is_overdrawn, 0.0 AS fees_charged, 0.0 AS interest_earned
FROM g
