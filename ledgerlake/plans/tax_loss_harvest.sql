WITH latest AS (
    SELECT DISTINCT ON (portfolio_id) * FROM investment_portfolios
    ORDER BY portfolio_id, updated_at DESC NULLS LAST
),
entries AS (
    SELECT portfolio_id, customer_id, unnest(holdings) AS h
    FROM latest WHERE status = 'ACTIVE' AND tax_loss_harvesting_enabled
)
SELECT h.holding_id AS holding_id, portfolio_id, customer_id, h.asset_symbol AS asset_symbol,
       h.asset_class AS asset_class, h.acquired_date AS acquired_date,
       round(h.quantity * (h.avg_cost_basis - h.current_price), 2) AS unrealized_loss,
       CASE h.asset_symbol WHEN 'VTI' THEN 'SCHB' WHEN 'VOO' THEN 'IVV' WHEN 'BND' THEN 'AGG' END
       AS replacement_symbol
FROM entries
WHERE h.quantity * (h.avg_cost_basis - h.current_price) > 1000
  AND h.acquired_date < DATE '2025-01-01' - 30
