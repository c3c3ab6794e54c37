-- uses: current_assets, daily_unit_prices
WITH steps AS (
    SELECT
        strategy_name, asset_name, date,
        sum(sum(amounts)) OVER (PARTITION BY strategy_name, asset_name ORDER BY date) AS units
    FROM trades SEMI JOIN current_assets USING (asset_name)
    WHERE amounts <> 999999
    GROUP BY strategy_name, asset_name, date
),
holding_days AS (
    SELECT
        h.strategy_name, prices.date,
        units * unit_price AS worth,
        lag(units) OVER days * (unit_price - lag(unit_price) OVER days) AS earned
    FROM (SELECT DISTINCT strategy_name, asset_name FROM steps) AS h
    JOIN daily_unit_prices AS prices USING (asset_name)
    ASOF JOIN steps
        ON steps.strategy_name = h.strategy_name AND steps.asset_name = h.asset_name AND steps.date <= prices.date
    WINDOW days AS (PARTITION BY h.strategy_name, h.asset_name ORDER BY prices.date)
)
SELECT strategy_name, date, coalesce(sum(worth), 0) AS balance, coalesce(sum(earned), 0) AS gain
FROM holding_days
GROUP BY ALL
