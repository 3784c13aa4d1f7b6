-- One row per merchant id with the name and category of its latest silver transaction.
WITH s AS (
  SELECT * FROM bank_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) = 1
), m AS (
  SELECT merchant_id,
    arg_max_null(merchant_name, (transaction_date, transaction_id)) AS merchant_name,
    arg_max_null(merchant_category, (transaction_date, transaction_id)) AS merchant_category
  FROM s WHERE transaction_date IS NOT NULL AND amount > 0 AND merchant_id IS NOT NULL
  GROUP BY merchant_id
)
SELECT merchant_id, merchant_name, merchant_category,
  CASE WHEN merchant_category IN ('Gambling', 'Adult Entertainment', 'Crypto') THEN 'High Risk'
       WHEN merchant_category IN ('Gas Station', 'Grocery', 'Pharmacy') THEN 'Low Risk'
       ELSE 'Medium Risk' END AS merchant_type,
  CASE WHEN merchant_category IN ('Gambling', 'Adult Entertainment', 'Crypto') THEN 'High'
       ELSE 'Low' END AS risk_level,
  coalesce(merchant_category IN ('Gambling', 'Adult Entertainment', 'Crypto'), false)
    AS is_high_risk,
  TIMESTAMPTZ '2025-01-01 00:00:00+00' AS effective_from,
  CAST(NULL AS TIMESTAMPTZ) AS effective_to, true AS is_current
FROM m
