-- uses: current_assets
WITH held AS (
    SELECT asset_name, if(bool_or(amounts = 999999), 999999, sum(amounts))::BIGINT AS quantity FROM trades GROUP BY ALL
),
aged AS (SELECT *, ((SELECT max(updated_at) FROM assets) - updated_at)::INT AS age_days FROM current_assets)
SELECT asset_name, updated_at, age_days, quantity, price_nok * if(quantity = 999999, 1, quantity) AS balance
FROM held JOIN aged USING (asset_name)
WHERE quantity <> 0 AND age_days > 30
