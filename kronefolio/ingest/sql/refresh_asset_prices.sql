-- uses: daily_closes
WITH latest AS (SELECT symbol, max(date) AS date, arg_max(close, date) AS close FROM daily_closes GROUP BY symbol)
SELECT
    assets.* REPLACE (coalesce(close, price) AS price, coalesce(date, updated_at) AS updated_at),
    symbol IS NOT NULL AS refreshed
FROM assets LEFT JOIN latest ON symbol = asset_id AND date > updated_at
