-- Available balance and year-to-date interest (month 1 of 2025) per silver account.
WITH s AS (
  SELECT * FROM accounts
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST) = 1
)
SELECT account_id, balance, hold_amount, interest_rate,
  balance - coalesce(hold_amount, 0) AS derived_available_balance,
  round(balance * interest_rate / 100 * 1 / 12, 2) AS derived_ytd_interest
FROM s WHERE customer_id IS NOT NULL
