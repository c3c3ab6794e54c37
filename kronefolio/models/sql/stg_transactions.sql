-- uses: priced_trades
SELECT
    date, asset_name, asset_id, price_nok AS price, currency AS original_currency, amounts,
    strategy_name, strategy_details, version AS transaction_version
FROM priced_trades
