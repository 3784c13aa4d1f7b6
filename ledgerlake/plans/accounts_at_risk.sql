-- Silver accounts with overdraft risk, dormancy or a balance below the minimum.
WITH s AS (
  SELECT * FROM accounts
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST) = 1
), a AS (
  SELECT *,
    CAST(date_diff('day', CAST(account_open_date AT TIME ZONE 'UTC' AS DATE), DATE '2025-01-01')
         AS INTEGER) AS account_age_days,
    CAST(date_diff('day', CAST(last_transaction_date AT TIME ZONE 'UTC' AS DATE),
                   DATE '2025-01-01') AS INTEGER) AS days_since_last_transaction
  FROM s WHERE customer_id IS NOT NULL
), f AS (
  SELECT *, coalesce(days_since_last_transaction > 180, false) AS is_dormant,
    coalesce(overdraft_protection = false AND available_balance < minimum_balance, false)
      AS has_overdraft_risk,
    coalesce(balance < minimum_balance, false) AS below
  FROM a
)
SELECT * EXCLUDE (below),
  CASE WHEN has_overdraft_risk THEN 'Overdraft Risk' WHEN is_dormant THEN 'Dormant Account'
       ELSE 'Below Minimum Balance' END AS risk_reasons
FROM f WHERE has_overdraft_risk OR is_dormant OR below
