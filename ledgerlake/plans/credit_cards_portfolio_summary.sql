-- Silver card book by card type and status.
WITH silver AS (
  SELECT * FROM credit_cards
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY updated_at DESC NULLS LAST) = 1
), g AS (
  SELECT card_type, card_status, count(*)::BIGINT AS card_count,
    sum(credit_limit) AS total_credit_extended, sum(current_balance) AS total_outstanding,
    avg(utilization_percent) AS avg_utilization, sum(rewards_earned_ytd) AS total_rewards_earned,
    count(*) FILTER (WHERE is_delinquent)::BIGINT AS delinquent_count,
    count(*) FILTER (WHERE autopay_enabled)::BIGINT AS autopay_count, avg(apr) AS avg_apr
  FROM silver WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN total_credit_extended > 0
               THEN round(100.0 * total_outstanding / total_credit_extended, 2) ELSE 0 END
            AS total_utilization,
  round(100.0 * delinquent_count / card_count, 2) AS delinquency_rate,
  round(100.0 * autopay_count / card_count, 2) AS autopay_adoption
FROM g
