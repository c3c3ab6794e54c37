-- uses: weighted_holdings
SELECT
    strategy_name, place, asset_name, balance, weight,
    sum(weight) OVER (PARTITION BY strategy_name ORDER BY place) AS cumulative_weight
FROM weighted_holdings
WHERE place <= 10
