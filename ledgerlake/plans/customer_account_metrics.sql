-- Per-customer rollup of silver accounts (newest extract per account, owner present).
WITH s AS (
  SELECT * FROM accounts
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST) = 1
), a AS (
  SELECT *, date_diff('day', CAST(account_open_date AT TIME ZONE 'UTC' AS DATE), DATE '2025-01-01')
      AS age_days,
    date_diff('day', CAST(last_transaction_date AT TIME ZONE 'UTC' AS DATE), DATE '2025-01-01')
      AS idle_days
  FROM s WHERE customer_id IS NOT NULL
)
SELECT customer_id, count(*)::BIGINT AS total_accounts, sum(balance) AS total_account_balance,
  sum(available_balance) AS total_available_balance,
  count(*) FILTER (WHERE account_status = 'Active')::BIGINT AS active_accounts,
  count(*) FILTER (WHERE idle_days > 180)::BIGINT AS dormant_accounts,
  list_sort(list(account_type) FILTER (WHERE account_type IS NOT NULL)) AS account_types_list,
  max(round(age_days / 365.0, 2)) AS longest_account_tenure,
  sum(transaction_count_30d)::BIGINT AS total_transactions_30d,
  avg(CASE WHEN balance >= 2 * minimum_balance THEN 100 WHEN balance >= minimum_balance THEN 75
           WHEN balance >= 0.5 * minimum_balance THEN 50 ELSE 25 END) AS avg_account_health
FROM a GROUP BY customer_id
