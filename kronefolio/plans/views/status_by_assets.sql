FROM {fct_status}
|> AGGREGATE
    bool_or(purchase_amounts = {lump}) AS is_lump,
    sum(purchase_amounts) AS units,
    sum(purchase_sum) AS purchase_sum,
    avg(balance) AS mean_balance,
    IF(bool_or(balance = {lump}), {lump}, sum(balance)) AS added_balance
    GROUP BY asset_name
|> EXTEND IF(is_lump, {lump}, units) AS purchase_amounts, IF(is_lump, mean_balance, added_balance) AS balance
|> EXTEND balance - purchase_sum AS profit, purchase_amounts <> 0 AND abs(balance) >= {smallest_sum} AS is_open
|> LEFT JOIN {stg_assets} USING (asset_name)
|> SELECT
    asset_name, asset_id, main_group, sub_group, sector, region, sub_region,
    purchase_amounts, purchase_sum, balance, profit,
    IF(is_open, try_divide(profit, purchase_sum) * 100, NULL) AS profit_percentage,
    IF(is_lump, NULL, try_divide(purchase_sum, units)) AS average_purchase_price
