-- uses: priced_trades
SELECT
    asset_name, strategy_name, strategy_details,
    bool_or(amounts = 999999) AS is_lump,
    if(is_lump, 999999, sum(amounts))::BIGINT AS purchase_amounts,
    sum(value_nok) AS purchase_sum,
    count(*) AS trade_count,
    max(date) AS last_trade_date
FROM priced_trades
GROUP BY asset_name, strategy_name, strategy_details
