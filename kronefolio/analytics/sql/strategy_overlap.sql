-- uses: weighted_holdings
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY strategy_name) AS held FROM weighted_holdings)
SELECT
    a.strategy_name AS strategy_a, b.strategy_name AS strategy_b, count(*) AS shared_assets,
    shared_assets / (a.held + b.held - shared_assets) AS jaccard,
    sum(least(a.weight, b.weight)) AS weight_overlap
FROM sized AS a JOIN sized AS b ON a.asset_name = b.asset_name AND a.strategy_name < b.strategy_name
GROUP BY a.strategy_name, b.strategy_name, a.held, b.held
