-- Silver accounts: newest extract per id with age, dormancy, health and activity bands.
WITH s AS (
  SELECT * FROM accounts
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST) = 1
), a AS (
  SELECT *,
    date_diff('day', CAST(account_open_date AT TIME ZONE 'UTC' AS DATE), DATE '2025-01-01') AS age,
    date_diff('day', CAST(last_transaction_date AT TIME ZONE 'UTC' AS DATE), DATE '2025-01-01')
      AS idle
  FROM s WHERE customer_id IS NOT NULL
)
SELECT * EXCLUDE (age, idle),
  CAST(age AS INTEGER) AS account_age_days, round(age / 365.0, 2) AS account_age_years,
  CAST(idle AS INTEGER) AS days_since_last_transaction,
  coalesce(idle > 180, false) AS is_dormant,
  CASE WHEN balance < 1000 THEN 'Low' WHEN balance < 10000 THEN 'Medium'
       WHEN balance < 50000 THEN 'High' ELSE 'Very High' END AS balance_category,
  coalesce(overdraft_protection = false AND available_balance < minimum_balance, false)
    AS has_overdraft_risk,
  CASE WHEN balance >= 2 * minimum_balance THEN 100 WHEN balance >= minimum_balance THEN 75
       WHEN balance >= 0.5 * minimum_balance THEN 50 ELSE 25 END AS account_health_score,
  CASE WHEN transaction_count_30d > 50 THEN 'High' WHEN transaction_count_30d > 20 THEN 'Medium'
       WHEN transaction_count_30d > 5 THEN 'Low' ELSE 'Inactive' END AS monthly_activity_level,
  TIMESTAMPTZ '2025-01-01 00:00:00+00' AS silver_updated_at
FROM a
