-- Silver card spend matched to the owner's card with the same last four digits.
WITH t AS (
  SELECT * FROM bank_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) = 1
), st AS (SELECT * FROM t WHERE transaction_date IS NOT NULL AND amount > 0
                            AND card_last_4 IS NOT NULL),
k AS (
  SELECT * FROM credit_cards
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY updated_at DESC NULLS LAST) = 1
), best AS (
  SELECT * FROM k WHERE customer_id IS NOT NULL AND card_last_4 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, card_last_4 ORDER BY card_id) = 1
)
SELECT st.transaction_id,
  CAST(strftime(st.transaction_date AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_key,
  st.customer_id, coalesce(best.card_id, 'UNKNOWN') AS card_id,
  CASE WHEN best.card_id IS NULL THEN 'Unknown' ELSE best.card_type END AS card_type,
  CASE WHEN best.card_id IS NULL THEN 0.0 ELSE best.credit_limit END AS credit_limit,
  CASE WHEN best.card_id IS NULL THEN 0.0 ELSE best.available_credit END AS available_credit,
  st.amount, st.merchant_category, coalesce(st.status = 'Failed', false) AS is_declined,
  0.0 AS fee_amount, 0.0 AS rewards_earned
FROM st LEFT JOIN best ON best.customer_id = st.customer_id AND best.card_last_4 = st.card_last_4
