SELECT /*+ BROADCAST(calendar) */
    date, asset_name, asset_id,
    decode(currency, 'NOK', price, 'USD', price * usdnok, 'KRW', try_divide(price, nokkrw)) AS price,
    currency AS original_currency, amounts, strategy_name, strategy_details, transaction_version
FROM {base_transactions} LEFT JOIN {stg_fx} AS calendar USING (date)
