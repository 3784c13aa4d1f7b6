-- Spend of 2024 by day, month, current customer segment and merchant category.
WITH t AS (
  SELECT * FROM bank_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) = 1
), st AS (SELECT * FROM t WHERE transaction_date IS NOT NULL AND amount > 0),
seg AS (
  SELECT customer_id, customer_segment FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1
), m AS (
  SELECT merchant_id,
    arg_max_null(merchant_category, (transaction_date, transaction_id)) AS merchant_category
  FROM st WHERE merchant_id IS NOT NULL GROUP BY merchant_id
)
SELECT CAST(st.transaction_date AT TIME ZONE 'UTC' AS DATE) AS date_value,
  strftime(st.transaction_date AT TIME ZONE 'UTC', '%B') AS month_name,
  seg.customer_segment, m.merchant_category,
  sum(st.amount::DECIMAL(38,10))::DOUBLE AS total_amount, count(*)::BIGINT AS transaction_count
FROM st JOIN seg USING (customer_id) JOIN m USING (merchant_id)
WHERE year(st.transaction_date AT TIME ZONE 'UTC') = 2024
GROUP BY ALL
