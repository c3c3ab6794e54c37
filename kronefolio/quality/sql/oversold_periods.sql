WITH days AS (
    SELECT
        strategy_name, asset_name, date,
        sum(sum(amounts)) OVER (PARTITION BY strategy_name, asset_name ORDER BY date) AS quantity
    FROM trades
    WHERE asset_name IS NOT NULL AND amounts <> 999999
    GROUP BY strategy_name, asset_name, date
)
SELECT
    short.strategy_name, short.asset_name, min(short.date) AS short_from, covered.date AS covered_on,
    max(-short.quantity)::BIGINT AS missing_units
FROM (FROM days WHERE quantity < 0) AS short
ASOF LEFT JOIN (FROM days WHERE quantity >= 0) AS covered
    ON covered.strategy_name = short.strategy_name AND covered.asset_name = short.asset_name
    AND covered.date > short.date
GROUP BY ALL
