FROM {status_by_assets}
|> AGGREGATE sum(purchase_sum) AS purchase_sum, sum(balance) AS balance, sum(profit) AS profit GROUP BY main_group
|> SELECT
    main_group AS asset_main_group, purchase_sum, balance,
    try_divide(balance, sum(balance) OVER ()) * 100 AS balance_percentage,
    profit,
    IF(abs(balance) >= {smallest_sum}, try_divide(balance - purchase_sum, purchase_sum) * 100, NULL)
        AS profit_percentage
