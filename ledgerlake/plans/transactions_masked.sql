-- Silver transactions as a data analyst sees them: amount bands, fraud score restricted.
WITH s AS (
  SELECT * FROM bank_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) = 1
)
SELECT transaction_id, account_id, customer_id, transaction_date, transaction_type,
  CASE WHEN amount < 1000 THEN '$0-$1K' WHEN amount < 10000 THEN '$1K-$10K'
       WHEN amount < 50000 THEN '$10K-$50K' WHEN amount < 100000 THEN '$50K-$100K'
       ELSE '$100K+' END AS amount,
  CASE WHEN balance_after IS NULL THEN NULL WHEN balance_after < 1000 THEN '$0-$1K'
       WHEN balance_after < 10000 THEN '$1K-$10K' WHEN balance_after < 50000 THEN '$10K-$50K'
       WHEN balance_after < 100000 THEN '$50K-$100K' ELSE '$100K+' END AS balance_after,
  CASE WHEN fraud_score IS NOT NULL THEN 'RESTRICTED' END AS fraud_score
FROM s WHERE transaction_date IS NOT NULL AND amount > 0
