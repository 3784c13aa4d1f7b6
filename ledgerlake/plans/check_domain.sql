-- Range, pattern and allowed-value violations per rule (non-null values only).
SELECT 'customers' AS table_name, 'credit_score' AS column_name, 'range_300_850' AS rule,
  count(credit_score)::BIGINT AS rows_checked,
  count(*) FILTER (WHERE credit_score NOT BETWEEN 300 AND 850)::BIGINT AS violations
FROM customers
UNION ALL
SELECT 'customers', 'email', 'email_pattern', count(email)::BIGINT,
  count(*) FILTER (WHERE NOT regexp_full_match(trim(email),
    '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'))::BIGINT
FROM customers
UNION ALL
SELECT 'accounts', 'account_status', 'allowed_status', count(account_status)::BIGINT,
  count(*) FILTER (WHERE account_status NOT IN ('Active', 'Dormant', 'Frozen', 'Closed'))::BIGINT
FROM accounts
UNION ALL
SELECT 'bank_transactions', 'amount', 'positive', count(amount)::BIGINT,
  count(*) FILTER (WHERE amount <= 0)::BIGINT FROM bank_transactions
UNION ALL
SELECT 'bank_transactions', 'fraud_score', 'range_0_1', count(fraud_score)::BIGINT,
  count(*) FILTER (WHERE fraud_score NOT BETWEEN 0 AND 1)::BIGINT FROM bank_transactions
UNION ALL
SELECT 'loans', 'interest_rate', 'range_0_30', count(interest_rate)::BIGINT,
  count(*) FILTER (WHERE interest_rate NOT BETWEEN 0 AND 30)::BIGINT FROM loans
UNION ALL
SELECT 'credit_cards', 'utilization_percent', 'range_0_100', count(utilization_percent)::BIGINT,
  count(*) FILTER (WHERE utilization_percent NOT BETWEEN 0 AND 100)::BIGINT FROM credit_cards
