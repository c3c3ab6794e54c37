FROM {fct_status}
|> AGGREGATE
    bool_or(purchase_amounts = {lump}) AS is_lump,
    sum(purchase_amounts) AS units,
    sum(purchase_sum * purchase_amounts) AS weighted_cost,
    sum(purchase_sum) AS purchase_sum,
    sum(balance) AS balance
    GROUP BY strategy_name
|> EXTEND IF(is_lump, {lump}, units) AS purchase_amounts
|> EXTEND balance - purchase_sum AS profit, purchase_amounts <> 0 AND abs(balance) >= {smallest_sum} AS is_open
|> SELECT
    strategy_name, purchase_amounts, purchase_sum, balance, profit,
    IF(is_open, try_divide(profit, purchase_sum) * 100, NULL) AS profit_percentage,
    IF(is_lump, NULL, try_divide(weighted_cost, units)) AS average_purchase_price
