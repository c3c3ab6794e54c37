-- uses: fct_status
WITH totals AS (
    SELECT
        strategy_name,
        bool_or(purchase_amounts = 999999) AS is_lump,
        if(is_lump, 999999, sum(purchase_amounts))::BIGINT AS units,
        sum(purchase_sum) AS paid,
        sum(balance) AS worth,
        sum(purchase_sum * purchase_amounts) AS weighted_cost
    FROM fct_status
    GROUP BY strategy_name
)
SELECT
    strategy_name, units AS purchase_amounts, paid AS purchase_sum, worth AS balance, worth - paid AS profit,
    if(units <> 0 AND abs(worth) >= 0.01, 100 * profit / nullif(paid, 0), NULL) AS profit_percentage,
    if(is_lump, NULL, weighted_cost / nullif(units, 0)) AS average_purchase_price
FROM totals
