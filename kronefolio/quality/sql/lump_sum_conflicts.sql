SELECT
    asset_name, strategy_name, strategy_details,
    count(*) FILTER (amounts = 999999) AS lump_trades,
    count(*) - lump_trades AS ordinary_trades,
    (sum(amounts) - 999999 * lump_trades)::BIGINT AS units,
    if(lump_trades > 0, 'mixed_trades', 'adds_up_to_marker') AS cause
FROM trades
GROUP BY asset_name, strategy_name, strategy_details
HAVING units = 999999 OR (lump_trades > 0 AND units <> 0)
