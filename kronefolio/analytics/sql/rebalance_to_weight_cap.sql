-- uses: weighted_holdings
WITH trials AS (
    SELECT *, (1 - 0.05 * (place - 1)) / sum(weight) OVER (PARTITION BY strategy_name ORDER BY place DESC) AS factor
    FROM weighted_holdings
),
settled AS (
    SELECT
        strategy_name, count(*) AS held, sum(balance) AS total,
        arg_min(factor, place) FILTER (weight * factor <= 0.05) AS factor
    FROM trials
    GROUP BY strategy_name
)
SELECT
    strategy_name, asset_name, balance, weight,
    if(held > 20, least(0.05, weight * factor), 1 / held) AS target_weight,
    target_weight * total AS target_balance
FROM weighted_holdings JOIN settled USING (strategy_name)
