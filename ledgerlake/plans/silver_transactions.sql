-- Silver transactions: newest extract per id, calendar fields, bands, 24-hour
-- velocity per customer over whole epoch seconds, then the drop rules.
WITH dedup AS (
  SELECT * FROM bank_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) = 1
), vel AS (
  SELECT *,
    CASE WHEN transaction_date IS NOT NULL THEN count(*) OVER w END AS transactions_24h,
    CASE WHEN transaction_date IS NOT NULL THEN sum(amount) OVER w END AS amount_24h
  FROM (SELECT *, floor(epoch(transaction_date))::BIGINT AS s FROM dedup)
  WINDOW w AS (PARTITION BY customer_id ORDER BY s RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW)
), cal AS (
  SELECT *, hour(transaction_date AT TIME ZONE 'UTC') AS transaction_hour,
         dayofweek(transaction_date AT TIME ZONE 'UTC') + 1 AS transaction_day_of_week,
         month(transaction_date AT TIME ZONE 'UTC') AS transaction_month
  FROM vel
)
SELECT transaction_id, account_id, customer_id, transaction_date, transaction_type, amount,
  is_debit, balance_after, merchant_name, merchant_category, merchant_id, channel, status,
  description, reference_number, authorization_code, card_last_4, location_city, location_state,
  location_country, is_international, is_fraud, fraud_score, ip_address, device_id, created_at,
  updated_at, transaction_hour, transaction_day_of_week, transaction_month,
  coalesce(transaction_day_of_week IN (1, 7), false) AS is_weekend,
  coalesce(transaction_hour BETWEEN 0 AND 5, false) AS is_night_transaction,
  CASE WHEN amount < 50 THEN 'Small' WHEN amount < 500 THEN 'Medium'
       WHEN amount < 2000 THEN 'Large' ELSE 'Very Large' END AS amount_category,
  CASE WHEN is_international AND amount > 1000 THEN 'High'
       WHEN coalesce(transaction_hour BETWEEN 0 AND 5, false) AND amount > 500 THEN 'Medium'
       WHEN fraud_score > 0.5 THEN 'Medium' ELSE 'Low' END AS transaction_risk_flag,
  transactions_24h, amount_24h,
  coalesce(transactions_24h > 20, false) AS has_high_velocity,
  upper(trim(regexp_replace(merchant_name, '[^A-Za-z0-9 ]', '', 'g'))) AS merchant_name_clean,
  TIMESTAMPTZ '2025-01-01 00:00:00+00' AS silver_updated_at
FROM cal
WHERE transaction_date IS NOT NULL AND amount IS NOT NULL AND amount > 0
