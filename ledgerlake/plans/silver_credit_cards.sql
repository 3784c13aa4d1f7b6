-- Silver credit cards: newest extract per id, fractional month ages, expiry, bands and ratios.
WITH s AS (
  SELECT * FROM credit_cards
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY updated_at DESC NULLS LAST) = 1
), m AS (
  SELECT *, issue_date AT TIME ZONE 'UTC' AS i, expiry_date AT TIME ZONE 'UTC' AS e,
    TIMESTAMP '2025-01-01 00:00:00' AS n
  FROM s WHERE customer_id IS NOT NULL
), d AS (
  SELECT *,
    CASE WHEN i IS NULL THEN NULL
         WHEN day(n) = day(i) OR (day(n) = day(last_day(n)) AND day(i) = day(last_day(i)))
           THEN CAST((year(n) * 12 + month(n)) - (year(i) * 12 + month(i)) AS DOUBLE)
         ELSE floor(((year(n) * 12 + month(n)) - (year(i) * 12 + month(i))
                     + ((day(n) - day(i)) * 86400
                        + floor(epoch(n) - epoch(date_trunc('day', n)))
                        - floor(epoch(i) - epoch(date_trunc('day', i)))) / 2678400.0) * 1e8 + 0.5)
              / 1e8 END AS card_age_months,
    CASE WHEN e IS NULL THEN NULL
         WHEN day(e) = day(n) OR (day(e) = day(last_day(e)) AND day(n) = day(last_day(n)))
           THEN CAST((year(e) * 12 + month(e)) - (year(n) * 12 + month(n)) AS DOUBLE)
         ELSE floor(((year(e) * 12 + month(e)) - (year(n) * 12 + month(n))
                     + ((day(e) - day(n)) * 86400
                        + floor(epoch(e) - epoch(date_trunc('day', e)))
                        - floor(epoch(n) - epoch(date_trunc('day', n)))) / 2678400.0) * 1e8 + 0.5)
              / 1e8 END AS months_until_expiry
  FROM m
), f AS (
  SELECT * EXCLUDE (i, e, n), least(card_age_months, 12) AS a FROM d
)
SELECT * EXCLUDE (a),
  coalesce(months_until_expiry <= 3, false) AS is_expiring_soon,
  coalesce(expiry_date < TIMESTAMPTZ '2025-01-01 00:00:00+00', false) AS is_expired,
  CASE WHEN utilization_percent < 30 THEN 'Low' WHEN utilization_percent < 50 THEN 'Medium'
       WHEN utilization_percent < 75 THEN 'High' ELSE 'Very High' END AS utilization_category,
  CASE WHEN days_past_due = 0 THEN 'Current' WHEN days_past_due <= 30 THEN 'Late'
       WHEN days_past_due <= 60 THEN 'Delinquent' ELSE 'Seriously Delinquent' END
    AS payment_status,
  CASE WHEN late_payments + missed_payments = 0 THEN 'Excellent'
       WHEN late_payments <= 1 THEN 'Good' WHEN late_payments <= 3 THEN 'Fair' ELSE 'Poor' END
    AS payment_behavior,
  CASE WHEN utilization_percent < 30 AND late_payments = 0 AND days_past_due = 0 THEN 100
       WHEN utilization_percent < 50 AND late_payments <= 1 THEN 75
       WHEN utilization_percent < 75 THEN 50 ELSE 25 END AS card_health_score,
  CASE WHEN credit_limit < 5000 THEN 'Basic' WHEN credit_limit < 15000 THEN 'Standard'
       WHEN credit_limit < 30000 THEN 'Premium' ELSE 'Elite' END AS credit_limit_category,
  CASE WHEN a > 0 THEN round(current_balance::DECIMAL(38,10) * 100 / a) / 100
       ELSE 0 END AS monthly_spend_estimate,
  CASE WHEN a > 0 THEN round(rewards_earned_ytd::DECIMAL(38,10) / a) ELSE 0 END
    AS rewards_earn_rate_monthly,
  coalesce(utilization_percent > 80 OR is_delinquent OR missed_payments >= 2, false) AS is_at_risk,
  CASE WHEN statement_balance > 0
       THEN round(minimum_payment::DECIMAL(38,10) * 10000 / statement_balance) / 100
       ELSE 0 END AS min_payment_to_balance_ratio,
  coalesce(last_payment_amount > 0 AND last_payment_amount <= 1.1 * minimum_payment, false)
    AS paying_minimum_only,
  TIMESTAMPTZ '2025-01-01 00:00:00+00' AS silver_updated_at
FROM f
