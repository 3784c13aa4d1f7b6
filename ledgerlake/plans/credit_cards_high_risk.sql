-- Silver cards at risk, over 90% utilised, delinquent or paid at the minimum, with factors.
WITH s AS (
  SELECT * FROM credit_cards
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY updated_at DESC NULLS LAST) = 1
), f AS (
  SELECT *,
    coalesce(utilization_percent > 80 OR is_delinquent OR missed_payments >= 2, false) AS is_at_risk,
    coalesce(last_payment_amount > 0 AND last_payment_amount <= 1.1 * minimum_payment, false)
      AS paying_minimum_only
  FROM s WHERE customer_id IS NOT NULL
)
SELECT *, concat_ws(', ',
    CASE WHEN utilization_percent > 90 THEN 'High Utilization' END,
    CASE WHEN is_delinquent THEN 'Delinquent' END,
    CASE WHEN paying_minimum_only THEN 'Minimum Payments Only' END,
    CASE WHEN missed_payments >= 2 THEN 'Multiple Missed Payments' END) AS risk_factors
FROM f
WHERE is_at_risk OR coalesce(utilization_percent > 90, false) OR coalesce(is_delinquent, false)
   OR paying_minimum_only
