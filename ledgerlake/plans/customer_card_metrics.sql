-- Per-customer rollup of silver credit cards.
WITH s AS (
  SELECT * FROM credit_cards
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY updated_at DESC NULLS LAST) = 1
)
SELECT customer_id, count(*)::BIGINT AS total_credit_cards, sum(credit_limit) AS total_credit_limit,
  sum(current_balance) AS total_credit_card_balance,
  avg(utilization_percent) AS avg_credit_utilization, sum(rewards_balance) AS total_rewards_balance,
  count(*) FILTER (WHERE card_status = 'Active')::BIGINT AS active_credit_cards,
  count(*) FILTER (WHERE is_delinquent)::BIGINT AS delinquent_credit_cards,
  sum(minimum_payment) AS total_minimum_payment,
  list_sort(list(card_type) FILTER (WHERE card_type IS NOT NULL)) AS card_types_list,
  max(days_past_due) AS max_card_days_past_due
FROM s WHERE customer_id IS NOT NULL GROUP BY customer_id
