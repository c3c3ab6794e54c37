-- uses: weighted_holdings, daily_unit_prices
WITH RECURSIVE targets AS MATERIALIZED (
    SELECT
        strategy_name, asset_name, date, unit_price,
        balance / sum(balance) OVER (PARTITION BY strategy_name, date) AS share,
        dense_rank() OVER (PARTITION BY strategy_name ORDER BY date) AS payment
    FROM weighted_holdings JOIN daily_unit_prices USING (asset_name)
    WHERE day(date) = 1 AND usdnok > 0 AND nokkrw > 0 AND unit_price IS NOT NULL
),
days AS MATERIALIZED (
    SELECT
        strategy_name, today.date, today.payment,
        count(DISTINCT asset_name) AS asset_count,
        sum(1000 * past.share / past.unit_price * today.unit_price) AS held_value,
        sum(past.share / past.unit_price * today.unit_price) FILTER (past.payment = today.payment - 1) AS factor
    FROM targets AS today JOIN targets AS past USING (strategy_name, asset_name)
    WHERE past.date <= today.date
    GROUP BY ALL
),
rebalanced AS (
    SELECT strategy_name, payment, 1000::DOUBLE AS rebalanced_value FROM days WHERE payment = 1
    UNION ALL
    SELECT strategy_name, days.payment, rebalanced_value * factor + 1000
    FROM rebalanced JOIN days USING (strategy_name)
    WHERE days.payment = rebalanced.payment + 1
)
SELECT strategy_name, date, asset_count, 1000::DOUBLE * payment AS paid_in, held_value, rebalanced_value
FROM days JOIN rebalanced USING (strategy_name, payment)
