-- One row of business KPIs as of 2025-01-01 (alerts as in fraud_alerts.sql).
WITH fa AS (
  WITH d AS (
    SELECT * FROM bank_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) = 1
  ), v AS (
    SELECT *, CASE WHEN transaction_date IS NOT NULL THEN count(*) OVER w END AS transactions_24h,
      CASE WHEN transaction_date IS NOT NULL THEN sum(amount) OVER w END AS amount_24h
    FROM (SELECT *, floor(epoch(transaction_date))::BIGINT AS s FROM d)
    WINDOW w AS (PARTITION BY customer_id ORDER BY s RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW)
  ), st AS (
    SELECT * EXCLUDE (s), hour(transaction_date AT TIME ZONE 'UTC') AS transaction_hour,
      coalesce(hour(transaction_date AT TIME ZONE 'UTC') BETWEEN 0 AND 5, false)
        AS is_night_transaction,
      coalesce(transactions_24h > 20, false) AS has_high_velocity
    FROM v WHERE transaction_date IS NOT NULL AND amount > 0
  ), k AS (
    SELECT *, coalesce(is_fraud, false) AS f1, coalesce(fraud_score > 0.7, false) AS f2,
      has_high_velocity AS f3, coalesce(is_international AND amount > 2000, false) AS f4,
      coalesce(is_night_transaction AND amount > 1000, false) AS f5
    FROM st
  ), cs AS (
    SELECT * FROM customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1
  ), c AS (
    SELECT customer_id, concat_ws(' ', first_name, last_name) AS full_name,
      lower(trim(email)) AS email, regexp_replace(phone, '[^0-9+]', '', 'g') AS phone, risk_rating
    FROM cs WHERE lower(trim(email)) LIKE '%@%' AND age BETWEEN 18 AND 100
  ), a AS (
    SELECT account_id, account_type, balance FROM accounts
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST) = 1
  )
  SELECT k.transaction_id, k.account_id, k.customer_id, k.transaction_date, k.transaction_type,
    k.amount, k.is_debit, k.balance_after, k.merchant_name, k.merchant_category, k.merchant_id,
    k.channel, k.status, k.description, k.reference_number, k.authorization_code, k.card_last_4,
    k.location_city, k.location_state, k.location_country, k.is_international, k.is_fraud,
    k.fraud_score, k.ip_address, k.device_id, k.created_at, k.updated_at, k.transaction_hour,
    k.is_night_transaction, k.transactions_24h, k.amount_24h, k.has_high_velocity,
    c.full_name, c.email, c.phone, c.risk_rating, a.account_type, a.balance,
    CASE WHEN k.f1 THEN 'Critical' WHEN k.fraud_score > 0.85 THEN 'High'
         WHEN k.fraud_score > 0.7 THEN 'Medium' ELSE 'Low' END AS alert_severity,
    concat_ws('; ', CASE WHEN k.f1 THEN 'Confirmed Fraud' END,
              CASE WHEN k.f2 THEN 'High Fraud Score (' || printf('%.3f', round(k.fraud_score, 3)) || ')'
                   END,
              CASE WHEN k.f3 THEN 'Unusual Transaction Velocity' END,
              CASE WHEN k.f4 THEN 'Large International Transaction' END,
              CASE WHEN k.f5 THEN 'Large Night Transaction' END) AS alert_reason,
    CASE WHEN k.f1 THEN 'Block Card & Contact Customer'
         WHEN k.fraud_score > 0.85 THEN 'Hold Transaction & Verify'
         WHEN k.fraud_score > 0.7 THEN 'Alert Customer' ELSE 'Monitor' END AS recommended_action,
    TIMESTAMPTZ '2025-01-01 00:00:00+00' AS alert_generated_at
  FROM k LEFT JOIN c USING (customer_id) LEFT JOIN a USING (account_id)
  WHERE k.f1 OR k.f2 OR k.f3 OR k.f4 OR k.f5
), a AS (
  SELECT * FROM accounts WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST) = 1
), t AS (
  SELECT * FROM bank_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) = 1
), l AS (
  SELECT * FROM loans WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY updated_at DESC NULLS LAST) = 1
)
SELECT TIMESTAMPTZ '2025-01-01 00:00:00+00' AS kpi_at,
  (SELECT count(*) FROM a)::BIGINT AS total_accounts,
  (SELECT count(*) FROM a WHERE account_status = 'Active')::BIGINT AS active_accounts,
  (SELECT sum(balance::DECIMAL(38,10))::DOUBLE FROM a) AS total_balance,
  (SELECT count(*) FROM t WHERE transaction_date IS NOT NULL AND amount > 0
     AND transaction_date >= TIMESTAMPTZ '2024-12-31 00:00:00+00'
     AND transaction_date < TIMESTAMPTZ '2025-01-01 00:00:00+00')::BIGINT AS transactions_24h,
  (SELECT coalesce(sum(amount::DECIMAL(38,10))::DOUBLE, 0) FROM t
   WHERE transaction_date IS NOT NULL AND amount > 0
     AND transaction_date >= TIMESTAMPTZ '2024-12-31 00:00:00+00'
     AND transaction_date < TIMESTAMPTZ '2025-01-01 00:00:00+00') AS volume_24h,
  (SELECT count(*) FROM fa)::BIGINT AS total_alerts,
  (SELECT count(*) FROM fa WHERE alert_severity = 'Critical')::BIGINT AS critical_alerts,
  (SELECT count(*) FROM l WHERE CASE WHEN loan_status = 'In Default' THEN 'Default'
                                     WHEN days_past_due > 90 THEN 'Serious Delinquency'
                                     WHEN is_delinquent THEN 'Delinquent' ELSE loan_status END
                                = 'Active')::BIGINT AS active_loans,
  (SELECT count(*) FROM l WHERE is_delinquent)::BIGINT AS delinquent_loans,
  (SELECT sum(remaining_balance::DECIMAL(38,10))::DOUBLE FROM l) AS outstanding_balance
