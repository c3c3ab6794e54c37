-- uses: stg_fx, fct_status, reconcile_balances, orphan_trades, duplicate_reference_keys, duplicate_trade_keys
SELECT 'not_null' AS check_name, 'fx_rates' AS relation, 'date' AS column_name, count(*) - count(date) AS failures
FROM fx_rates
UNION ALL SELECT 'not_null', 'fx_rates', 'usdnok', count(*) - count(usdnok) FROM fx_rates
UNION ALL SELECT 'not_null', 'fx_rates', 'nokkrw', count(*) - count(nokkrw) FROM fx_rates
UNION ALL SELECT 'not_null', 'stg_fx', 'date', count(*) - count(date) FROM stg_fx
UNION ALL SELECT 'not_null', 'stg_fx', 'usdnok', count(*) - count(usdnok) FROM stg_fx
UNION ALL SELECT 'not_null', 'stg_fx', 'nokkrw', count(*) - count(nokkrw) FROM stg_fx
UNION ALL SELECT 'unique', 'fx_rates', 'date', count(*) FROM duplicate_reference_keys WHERE relation = 'fx_rates'
UNION ALL SELECT 'unique', 'stg_fx', 'date', count(*) FROM (SELECT date FROM stg_fx GROUP BY date HAVING count(*) > 1)
UNION ALL SELECT 'unique', 'strategies', 'name', count(*) FROM duplicate_reference_keys WHERE relation = 'strategies'
UNION ALL SELECT 'relationship', 'trades', 'asset_name', count(*) FROM orphan_trades WHERE failed_link = 'asset_name'
UNION ALL SELECT 'relationship', 'trades', 'asset_id', count(*) FROM orphan_trades WHERE failed_link = 'asset_id'
UNION ALL
SELECT 'relationship', 'trades', 'strategy_name', count(*) FROM orphan_trades WHERE failed_link = 'strategy_name'
UNION ALL SELECT 'unique_combination', 'trades', 'trade_key', count(*) FROM duplicate_trade_keys
UNION ALL SELECT 'non_negative', 'fct_status', 'purchase_amounts', count(*) FROM fct_status WHERE purchase_amounts < 0
UNION ALL SELECT 'non_negative', 'fct_status', 'balance', count(*) FROM fct_status WHERE balance < 0
UNION ALL SELECT 'reconcile', 'reports', 'balance', count(*) FROM reconcile_balances
