-- Card tier, available credit, utilisation and minimum payment recomputed.
WITH k AS (
  SELECT * FROM credit_cards
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY updated_at DESC NULLS LAST) = 1
), cs AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1
), c AS (
  SELECT customer_id, credit_score, annual_income FROM cs
  WHERE lower(trim(email)) LIKE '%@%' AND age BETWEEN 18 AND 100
)
SELECT k.card_id, k.customer_id,
  CASE WHEN c.credit_score >= 750 AND c.annual_income >= 100000 THEN 'Platinum'
       WHEN c.credit_score >= 700 AND c.annual_income >= 75000 THEN 'Gold'
       WHEN c.credit_score >= 650 AND c.annual_income >= 50000 THEN 'Silver' ELSE 'Basic' END
    AS derived_tier,
  k.credit_limit - k.current_balance AS derived_available_credit,
  CASE WHEN k.credit_limit > 0 THEN round(100.0 * k.current_balance / k.credit_limit, 2) END
    AS derived_utilization,
  coalesce(greatest(25.0, round(0.02 * k.statement_balance::DECIMAL(38,10), 2)::DOUBLE), 25.0)
    AS derived_minimum_payment
FROM k LEFT JOIN c USING (customer_id)
WHERE k.customer_id IS NOT NULL
