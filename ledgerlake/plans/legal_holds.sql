-- Legal holds of erasure subjects: open loans and High/Critical real-time alerts
-- (eight indicators, 10-minute velocity over every raw row) in the 90 days before as_of.
WITH subj AS (
  SELECT DISTINCT customer_id FROM privacy_requests
  WHERE request_type = 'ERASURE' AND customer_id IS NOT NULL
), l AS (
  SELECT * FROM loans WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY updated_at DESC NULLS LAST) = 1
), ol AS (
  SELECT customer_id, count(*) AS open_loans FROM l
  WHERE loan_status IN ('Active', 'Delinquent') GROUP BY customer_id
), t AS (
  SELECT *, count(*) OVER (PARTITION BY customer_id ORDER BY floor(epoch(transaction_date))
                           RANGE BETWEEN 600 PRECEDING AND CURRENT ROW) AS n10
  FROM bank_transactions
  WHERE transaction_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM subj)
), s AS (
  SELECT customer_id, transaction_date,
    floor(100 * (
      CASE WHEN amount > 5000 THEN 1 ELSE 0 END
      + CASE WHEN hour(transaction_date AT TIME ZONE 'UTC') BETWEEN 0 AND 5 THEN 1 ELSE 0 END
      + CASE WHEN is_international THEN 1 ELSE 0 END
      + CASE WHEN amount % 100 = 0 THEN 1 ELSE 0 END
      + CASE WHEN dayofweek(transaction_date AT TIME ZONE 'UTC') IN (0, 6) THEN 1 ELSE 0 END
      + CASE WHEN status = 'Failed' THEN 1 ELSE 0 END
      + CASE WHEN merchant_category IN ('Gambling', 'Crypto', 'Gift Cards', 'Wire Transfer')
             THEN 1 ELSE 0 END
      + CASE WHEN n10 > 5 THEN 1 ELSE 0 END) / 8) AS score
  FROM t
), ra AS (
  SELECT customer_id, count(*) AS recent_alerts FROM s
  WHERE score >= 50 AND transaction_date >= TIMESTAMPTZ '2024-10-03 00:00:00+00'
    AND transaction_date < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  GROUP BY customer_id
)
SELECT subj.customer_id, coalesce(open_loans, 0)::BIGINT AS open_loans,
  coalesce(recent_alerts, 0)::BIGINT AS recent_alerts,
  coalesce(open_loans, 0) > 0 OR coalesce(recent_alerts, 0) > 0 AS has_hold,
  concat_ws(', ', CASE WHEN coalesce(open_loans, 0) > 0 THEN 'ACTIVE_LOANS' END,
            CASE WHEN coalesce(recent_alerts, 0) > 0 THEN 'RECENT_FRAUD_ALERTS' END)
    AS hold_reasons
FROM subj LEFT JOIN ol USING (customer_id) LEFT JOIN ra USING (customer_id)
