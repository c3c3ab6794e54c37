-- uses: orphan_trades, duplicate_trade_keys
SELECT
    date, asset_name, price, amounts, 'unknown_' || replace(failed_link, 'strategy_name', 'strategy') AS alert,
    count(*) AS offences
FROM orphan_trades
GROUP BY ALL
UNION ALL
SELECT date, asset_name, price, amounts, 'repeated_key', copies - 1 FROM duplicate_trade_keys
