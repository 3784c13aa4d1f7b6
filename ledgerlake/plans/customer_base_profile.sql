-- Raw customer extract profile: rows, distinct ids, mean score, subprime rows.
SELECT count(*)::BIGINT AS total_rows,
       count(DISTINCT customer_id)::BIGINT AS distinct_customers,
       avg(credit_score) AS avg_credit_score,
       count(*) FILTER (WHERE credit_score < 600)::BIGINT AS subprime_rows
FROM customers
