-- uses: priced_trades
SELECT
    strategy_name, asset_name, date, price_nok, amounts < 0 AS is_sale, abs(amounts) AS units,
    sum(units) OVER (PARTITION BY strategy_name, asset_name, is_sale ORDER BY date, price_nok ROWS UNBOUNDED PRECEDING)
        AS last_unit,
    sum(greatest(-amounts, 0)) OVER (PARTITION BY strategy_name, asset_name) AS ever_sold
FROM priced_trades
WHERE asset_name IS NOT NULL AND price_nok IS NOT NULL AND amounts NOT IN (0, 999999)
