-- Service fraud rule over silver transactions: base 10, +40, +30, +20, capped at 100.
WITH s AS (
  SELECT * FROM bank_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) = 1
), k AS (
  SELECT transaction_id, coalesce(amount > 5000, false) AS big,
    coalesce(is_international, false) AS intl,
    coalesce(hour(transaction_date AT TIME ZONE 'UTC') BETWEEN 0 AND 5, false) AS night
  FROM s WHERE transaction_date IS NOT NULL AND amount > 0
)
SELECT transaction_id,
  least(10.0 + CASE WHEN big THEN 40 ELSE 0 END + CASE WHEN intl THEN 30 ELSE 0 END
        + CASE WHEN night THEN 20 ELSE 0 END, 100.0) AS rule_score,
  least(10.0 + CASE WHEN big THEN 40 ELSE 0 END + CASE WHEN intl THEN 30 ELSE 0 END
        + CASE WHEN night THEN 20 ELSE 0 END, 100.0) > 70 AS is_high_risk,
  list_filter([CASE WHEN big THEN 'High amount' END,
               CASE WHEN intl THEN 'International transaction' END,
               CASE WHEN night THEN 'Night transaction' END], lambda x: x IS NOT NULL) AS risk_factors
FROM k
