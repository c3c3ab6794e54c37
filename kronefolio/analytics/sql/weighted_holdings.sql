-- uses: current_assets
WITH valued AS (
    SELECT strategy_name, asset_name, a.asset_id, price_nok * if(bool_or(amounts = 999999), 1, sum(amounts)) AS balance
    FROM trades JOIN current_assets AS a USING (asset_name)
    GROUP BY strategy_name, asset_name, a.asset_id, price_nok
)
SELECT
    *,
    balance / sum(balance) OVER (PARTITION BY strategy_name) AS weight,
    row_number() OVER (PARTITION BY strategy_name ORDER BY balance DESC, asset_name)::INT AS place
FROM valued
WHERE balance > 0
