WITH keyed(relation, column_name, key_value, whole_row) AS (
    SELECT 'fx_rates', 'date', date::VARCHAR, to_json(fx_rates) FROM fx_rates
    UNION ALL SELECT 'strategies', 'name', name, to_json(strategies) FROM strategies
    UNION ALL SELECT 'assets', 'asset_name', asset_name, to_json(assets) FROM assets
    UNION ALL SELECT 'assets', 'asset_id', asset_id, to_json(assets) FROM assets
)
SELECT relation, column_name, key_value, count(*) AS copies, count(DISTINCT whole_row) AS variants
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING copies > 1
