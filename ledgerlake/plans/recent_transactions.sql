-- Each customer's latest 20 silver transactions of the 30 days before as_of.
WITH s AS (
  SELECT * FROM bank_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) = 1
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id
                                    ORDER BY transaction_date DESC, transaction_id DESC)
                 AS INTEGER) AS position
  FROM s WHERE transaction_date IS NOT NULL AND amount > 0
    AND transaction_date >= TIMESTAMPTZ '2024-12-02 00:00:00+00'
    AND transaction_date < TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
SELECT customer_id, position, transaction_id, transaction_date, transaction_type, amount,
  upper(trim(regexp_replace(merchant_name, '[^A-Za-z0-9 ]', '', 'g'))) AS merchant_name_clean,
  status
FROM r WHERE position <= 20
