-- Custody transactions flagged high risk, AML score above 70 or over 10,000 USD.
SELECT transaction_id, customer_id, wallet_id, transaction_type, currency, amount, amount_usd,
  aml_risk_score, is_high_risk, risk_reasons
FROM crypto_transactions
WHERE coalesce(is_high_risk, false) OR coalesce(aml_risk_score > 70, false)
   OR coalesce(amount_usd > 10000, false)
ORDER BY aml_risk_score DESC NULLS LAST, amount_usd DESC NULLS LAST, transaction_id
