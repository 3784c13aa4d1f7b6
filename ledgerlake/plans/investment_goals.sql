WITH latest AS (
    SELECT DISTINCT ON (portfolio_id) * FROM investment_portfolios
    ORDER BY portfolio_id, updated_at DESC NULLS LAST
),
worth AS (
    SELECT *, coalesce(cash_balance, 0)::DOUBLE + coalesce(list_sum(list_transform(
               holdings, lambda h: coalesce(h.quantity::DOUBLE * h.current_price::DOUBLE, 0))), 0)
           AS now,
           date_diff('day', DATE '2025-01-01', target_date) / 365.25 AS years
    FROM latest WHERE status = 'ACTIVE' AND target_amount > 0 AND target_date IS NOT NULL
),
plans AS (
    SELECT *, target_amount::DOUBLE - now * pow(1.07, years) AS gap,
           CASE WHEN years <= 0 THEN now
                WHEN annualized_return >= -100
                THEN now * pow(1 + annualized_return::DOUBLE / 100, years) END AS projected_value
    FROM worth
)
SELECT portfolio_id, customer_id, primary_goal, target_amount, target_date, now AS current_value,
       100 * now / target_amount::DOUBLE AS progress_percent, years AS years_remaining,
       projected_value, projected_value >= target_amount::DOUBLE AS on_track,
       CASE WHEN years <= 0 THEN NULL WHEN gap <= 0 THEN 0
            ELSE gap * (0.07 / 12) / (pow(1 + 0.07 / 12, 12 * years) - 1) END
       AS required_monthly_savings
FROM plans
