-- Stored instant-payment rules per payment (copies once); BLOCK over REVIEW over ALERT.
WITH p AS (
  SELECT * FROM instant_payments QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1
), v AS (
  SELECT *,
    CASE WHEN initiated_at IS NULL OR originator_account_id IS NULL THEN 0 ELSE
      count(*) OVER (PARTITION BY originator_account_id ORDER BY initiated_at
                     RANGE BETWEEN INTERVAL 3600 SECONDS PRECEDING AND CURRENT ROW) END
      AS payments_last_hour,
    row_number() OVER (PARTITION BY originator_account_id, beneficiary_account_number
                       ORDER BY initiated_at NULLS FIRST, transaction_id) = 1 AS first_pair
  FROM p
), f AS (
  SELECT *, coalesce(amount > 10000, false) AS r1, payments_last_hour > 5 AS r2,
    coalesce(first_pair AND amount > 5000, false) AS r3,
    coalesce(hour(initiated_at AT TIME ZONE 'UTC') BETWEEN 0 AND 5 AND amount > 1000, false) AS r4
  FROM v
)
SELECT transaction_id, originator_account_id, initiated_at, amount,
  payments_last_hour::BIGINT AS payments_last_hour,
  list_filter([CASE WHEN r1 THEN 'LARGE_AMOUNT' END, CASE WHEN r2 THEN 'VELOCITY' END,
               CASE WHEN r3 THEN 'NEW_BENEFICIARY' END, CASE WHEN r4 THEN 'NIGHT' END],
              lambda x: x IS NOT NULL) AS triggered_rules,
  CASE WHEN r2 THEN 'BLOCK' WHEN r1 OR r3 THEN 'REVIEW' WHEN r4 THEN 'ALERT' ELSE 'ALLOW' END
    AS decision
FROM f
