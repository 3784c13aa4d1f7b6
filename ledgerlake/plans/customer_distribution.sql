-- Customer 360 rows per value tier, engagement, relationship and churn band.
WITH c360 AS (
  WITH cs AS (
    SELECT * FROM customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1
  ), c AS (
    SELECT customer_id, credit_score, annual_income,
      round(date_diff('day', CAST(account_open_date AT TIME ZONE 'UTC' AS DATE),
                      DATE '2025-01-01') / 365.0, 2) AS customer_tenure_years
    FROM cs WHERE lower(trim(email)) LIKE '%@%' AND age BETWEEN 18 AND 100
  ), acs AS (
    SELECT * FROM accounts
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST) = 1
  ), am AS (
    SELECT customer_id, count(*) AS total_accounts,
      sum(balance::DECIMAL(38,10))::DOUBLE AS total_account_balance,
      count(*) FILTER (WHERE account_status = 'Active') AS active_accounts,
      count(*) FILTER (WHERE date_diff('day', CAST(last_transaction_date AT TIME ZONE 'UTC' AS DATE),
                                       DATE '2025-01-01') > 180) AS dormant_accounts
    FROM acs WHERE customer_id IS NOT NULL GROUP BY customer_id
  ), ts AS (
    SELECT * FROM bank_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) = 1
  ), tm AS (
    SELECT customer_id, count(*) AS transactions_90d,
      sum(amount::DECIMAL(38,10))::DOUBLE AS transaction_volume_90d,
      avg(fraud_score) AS avg_fraud_score,
      (coalesce(sum(amount::DECIMAL(38,10)) FILTER (WHERE NOT is_debit), 0)
        - coalesce(sum(amount::DECIMAL(38,10)) FILTER (WHERE is_debit), 0))::DOUBLE AS net_flow_90d
    FROM ts WHERE transaction_date IS NOT NULL AND amount > 0
      AND transaction_date >= TIMESTAMPTZ '2024-10-03 00:00:00+00'
    GROUP BY customer_id
  ), ls AS (
    SELECT * FROM loans
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY updated_at DESC NULLS LAST) = 1
  ), lm AS (
    SELECT customer_id, count(*) AS total_loans,
      sum(remaining_balance::DECIMAL(38,10))::DOUBLE AS total_loan_balance,
      sum(monthly_payment::DECIMAL(38,10))::DOUBLE AS total_monthly_loan_payment,
      count(*) FILTER (WHERE loan_status = 'Active') AS active_loans,
      count(*) FILTER (WHERE is_delinquent) AS delinquent_loans,
      avg(risk_score) AS avg_loan_risk_score
    FROM ls WHERE customer_id IS NOT NULL GROUP BY customer_id
  ), ks AS (
    SELECT * FROM credit_cards
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY updated_at DESC NULLS LAST) = 1
  ), km AS (
    SELECT customer_id, count(*) AS total_credit_cards,
      sum(credit_limit::DECIMAL(38,10))::DOUBLE AS total_credit_limit,
      sum(current_balance::DECIMAL(38,10))::DOUBLE AS total_credit_card_balance,
      count(*) FILTER (WHERE is_delinquent) AS delinquent_credit_cards,
      sum(minimum_payment::DECIMAL(38,10))::DOUBLE AS total_minimum_payment
    FROM ks WHERE customer_id IS NOT NULL GROUP BY customer_id
  ), j AS (
    SELECT c.*,
      coalesce(am.total_accounts, 0)::BIGINT AS total_accounts,
      coalesce(am.total_account_balance, 0) AS total_account_balance,
      coalesce(am.active_accounts, 0)::BIGINT AS active_accounts,
      am.dormant_accounts::BIGINT AS dormant_accounts,
      coalesce(tm.transactions_90d, 0)::BIGINT AS transactions_90d,
      coalesce(tm.transaction_volume_90d, 0) AS transaction_volume_90d,
      tm.avg_fraud_score, tm.net_flow_90d,
      coalesce(lm.total_loans, 0)::BIGINT AS total_loans,
      coalesce(lm.total_loan_balance, 0) AS total_loan_balance,
      lm.total_monthly_loan_payment, coalesce(lm.active_loans, 0)::BIGINT AS active_loans,
      lm.delinquent_loans::BIGINT AS delinquent_loans, lm.avg_loan_risk_score,
      coalesce(km.total_credit_cards, 0)::BIGINT AS total_credit_cards,
      coalesce(km.total_credit_limit, 0) AS total_credit_limit,
      coalesce(km.total_credit_card_balance, 0) AS total_credit_card_balance,
      km.delinquent_credit_cards::BIGINT AS delinquent_credit_cards, km.total_minimum_payment
    FROM c LEFT JOIN am USING (customer_id) LEFT JOIN tm USING (customer_id)
      LEFT JOIN lm USING (customer_id) LEFT JOIN km USING (customer_id)
  ), w AS (
    SELECT *, total_account_balance AS total_assets,
      total_loan_balance + total_credit_card_balance AS total_liabilities,
      total_account_balance - (total_loan_balance + total_credit_card_balance) AS net_worth,
      coalesce(total_monthly_loan_payment, 0) + coalesce(total_minimum_payment, 0)
        AS total_monthly_obligations,
      (total_accounts + total_loans + total_credit_cards)::BIGINT AS product_count
    FROM j
  ), x AS (
    SELECT *,
      CASE WHEN annual_income > 0
           THEN round(12.0 * total_monthly_obligations / annual_income, 4)
           ELSE 0 END AS debt_to_income_ratio,
      product_count >= 3 AS is_multi_product,
      round(transaction_volume_90d::DECIMAL(38,10) * 1095 / 90
            + 0.02 * total_credit_card_balance::DECIMAL(38,10), 2)::DOUBLE
        AS estimated_lifetime_value
    FROM w
  ), s AS (
    SELECT *,
      round((coalesce(credit_score, 500) + coalesce(avg_loan_risk_score, 500) + 100
             - 100 * coalesce(avg_fraud_score, 0)) / 3.0, 0) AS risk_composite_score,
      CASE WHEN credit_score >= 750 AND coalesce(delinquent_loans, 0) = 0
                AND coalesce(delinquent_credit_cards, 0) = 0 AND debt_to_income_ratio < 0.36 THEN 100
           WHEN credit_score >= 700 AND debt_to_income_ratio < 0.43 THEN 75
           WHEN credit_score >= 650 THEN 50 ELSE 25 END AS customer_health_score,
      CASE WHEN transactions_90d = 0 OR dormant_accounts > 0 THEN 80
           WHEN delinquent_loans > 0 OR delinquent_credit_cards > 0 THEN 70
           WHEN transactions_90d < 5 AND customer_tenure_years < 1 THEN 60
           WHEN net_flow_90d < 0 THEN 40 ELSE 20 END AS churn_risk_score,
      CASE WHEN estimated_lifetime_value > 50000 AND is_multi_product AND credit_score >= 750
             THEN 'Platinum'
           WHEN estimated_lifetime_value > 25000 AND product_count >= 2 THEN 'Gold'
           WHEN estimated_lifetime_value > 10000 THEN 'Silver'
           WHEN estimated_lifetime_value > 5000 THEN 'Bronze' ELSE 'Basic' END
        AS customer_value_tier,
      CASE WHEN transactions_90d >= 50 THEN 'High' WHEN transactions_90d >= 20 THEN 'Medium'
           WHEN transactions_90d >= 5 THEN 'Low' ELSE 'Inactive' END AS engagement_level
    FROM x
  )
  SELECT customer_id, credit_score, annual_income, customer_tenure_years, total_accounts,
    total_account_balance, active_accounts, dormant_accounts, transactions_90d,
    transaction_volume_90d, avg_fraud_score, net_flow_90d, total_loans, total_loan_balance,
    total_monthly_loan_payment, active_loans, delinquent_loans, avg_loan_risk_score,
    total_credit_cards, total_credit_limit, total_credit_card_balance, delinquent_credit_cards,
    total_minimum_payment, total_assets, total_liabilities, net_worth, total_monthly_obligations,
    debt_to_income_ratio, product_count, is_multi_product, estimated_lifetime_value,
    risk_composite_score, customer_health_score, churn_risk_score, customer_value_tier,
    engagement_level,
    CASE WHEN is_multi_product AND customer_tenure_years >= 5 AND customer_health_score >= 75
           THEN 'Strong'
         WHEN product_count >= 2 AND customer_tenure_years >= 2 THEN 'Moderate'
         ELSE 'Weak' END AS relationship_strength
  FROM s
)
SELECT 'customer_value_tier' AS dimension, customer_value_tier AS category,
  count(*)::BIGINT AS customer_count FROM c360 GROUP BY 2
UNION ALL SELECT 'engagement_level', engagement_level, count(*)::BIGINT FROM c360 GROUP BY 2
UNION ALL SELECT 'relationship_strength', relationship_strength, count(*)::BIGINT FROM c360
  GROUP BY 2
UNION ALL SELECT 'churn_category', CASE WHEN churn_risk_score >= 70 THEN 'High Risk'
  WHEN churn_risk_score >= 40 THEN 'Medium Risk' ELSE 'Low Risk' END, count(*)::BIGINT
  FROM c360 GROUP BY 2
