-- Silver accounts as customer service sees them: last four digits, balances in thousands.
WITH s AS (
  SELECT * FROM accounts WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST) = 1
)
SELECT account_id, customer_id, account_type, account_status, branch_id,
  CASE WHEN account_number IS NOT NULL THEN '****' || right(account_number, 4) END
    AS account_number,
  CASE WHEN balance IS NOT NULL
       THEN '$' || CAST(CAST(round(balance::DECIMAL(38,10) / 1000, 0) AS BIGINT) AS VARCHAR) || 'K'
       END AS balance,
  CASE WHEN available_balance IS NOT NULL
       THEN '$' || CAST(CAST(round(available_balance::DECIMAL(38,10) / 1000, 0) AS BIGINT)
                        AS VARCHAR) || 'K' END AS available_balance,
  CASE WHEN minimum_balance IS NOT NULL
       THEN '$' || CAST(CAST(round(minimum_balance::DECIMAL(38,10) / 1000, 0) AS BIGINT)
                        AS VARCHAR) || 'K' END AS minimum_balance
FROM s
