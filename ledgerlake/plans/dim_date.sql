-- Calendar days 2020-01-01 .. 2030-12-31 widened to every transaction day.
WITH b AS (
  SELECT least(DATE '2020-01-01', coalesce(min(CAST(transaction_date AT TIME ZONE 'UTC' AS DATE)),
                                           DATE '2020-01-01')) AS lo,
         greatest(DATE '2030-12-31', coalesce(max(CAST(transaction_date AT TIME ZONE 'UTC' AS DATE)),
                                              DATE '2030-12-31')) AS hi
  FROM bank_transactions
), d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date_value,
  CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
  CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
  CAST(weekofyear(d) AS INTEGER) AS week, CAST(day(d) AS INTEGER) AS day_of_month,
  CAST(isodow(d) AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name,
  isodow(d) >= 6 AS is_weekend, false AS is_holiday,
  CAST(CASE WHEN month(d) >= 7 THEN year(d) ELSE year(d) - 1 END AS INTEGER) AS fiscal_year,
  CAST((month(d) + 5) % 12 // 3 + 1 AS INTEGER) AS fiscal_quarter
FROM d
