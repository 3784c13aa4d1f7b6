WITH latest AS (
    SELECT DISTINCT ON (wallet_id) * FROM crypto_wallets
    ORDER BY wallet_id, updated_at DESC NULLS LAST
)
SELECT blockchain, currency, count(*) AS wallet_count,
       sum(coalesce(available_balance, 0) + coalesce(pending_balance, 0)
           + coalesce(locked_balance, 0)) AS total_balance,
       sum(balance_usd) AS total_balance_usd, round(avg(balance_usd), 6) AS avg_balance_usd
FROM latest
WHERE wallet_type = 'COLD' AND wallet_status = 'ACTIVE'
GROUP BY blockchain, currency
