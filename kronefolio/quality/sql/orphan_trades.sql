SELECT 'asset_name' AS failed_link, * FROM trades ANTI JOIN assets USING (asset_name) WHERE asset_name IS NOT NULL
UNION ALL
SELECT 'asset_id', * FROM trades ANTI JOIN assets USING (asset_id) WHERE asset_id IS NOT NULL
UNION ALL
SELECT 'strategy_name', * FROM trades ANTI JOIN strategies ON name = strategy_name
