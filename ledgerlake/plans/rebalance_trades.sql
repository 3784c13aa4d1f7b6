WITH latest AS (
    SELECT DISTINCT ON (portfolio_id) * FROM investment_portfolios
    ORDER BY portfolio_id, updated_at DESC NULLS LAST
),
entries AS (
    SELECT portfolio_id, customer_id, unnest(holdings) AS h
    FROM latest WHERE status = 'ACTIVE' AND auto_rebalance_enabled
),
valued AS (
    SELECT *, CAST(h.quantity * h.current_price AS DECIMAL(24, 10)) AS value,
           CAST(sum(h.quantity * h.current_price) OVER (PARTITION BY portfolio_id)
                AS DECIMAL(24, 10)) AS total,
           h.target_allocation_percent AS target
    FROM entries
),
drifts AS (
    SELECT *, total * target * 0.01 - value AS trade,
           max(abs(100.0 * value / nullif(total, 0) - target)) OVER (PARTITION BY portfolio_id)
           AS drift
    FROM valued
)
SELECT h.holding_id AS holding_id, portfolio_id, customer_id, h.asset_symbol AS asset_symbol,
       CASE WHEN trade > 0 THEN 'BUY' ELSE 'SELL' END AS action, round(abs(trade), 2) AS amount,
       100.0 * value / total AS current_percent, target AS target_allocation_percent
FROM drifts
WHERE total > 0 AND drift > 5 AND abs(trade) > total * 0.01
