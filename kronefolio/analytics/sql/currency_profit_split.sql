-- uses: stg_fx, current_assets
WITH rates AS (
    SELECT date, 'USD' AS currency, usdnok AS rate FROM stg_fx
    UNION ALL
    SELECT date, 'KRW', 1 / nullif(nokkrw, 0) FROM stg_fx
),
today AS (SELECT currency, rate AS rate_now FROM rates WHERE date = (SELECT max(date) FROM rates))
SELECT
    asset_name, currency, sum(amounts)::BIGINT AS quantity,
    sum(amounts * (a.price - t.price) * rate_now) AS price_effect,
    sum(amounts * t.price * (rate_now - rate)) AS currency_effect,
    price_effect + currency_effect AS profit
FROM trades AS t
JOIN current_assets AS a USING (asset_name, currency)
JOIN rates USING (date, currency)
JOIN today USING (currency)
WHERE amounts <> 999999 AND rate IS NOT NULL
GROUP BY asset_name, currency
