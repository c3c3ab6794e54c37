-- uses: fct_status
WITH totals AS (
    SELECT
        asset_name,
        bool_or(purchase_amounts = 999999) AS is_lump,
        if(is_lump, 999999, sum(purchase_amounts))::BIGINT AS units,
        sum(purchase_sum) AS paid,
        if(is_lump, avg(balance), if(bool_or(balance = 999999), 999999, sum(balance))) AS worth
    FROM fct_status
    GROUP BY asset_name
)
SELECT
    asset_name, asset_id, main_group, sub_group, sector, region, sub_region,
    units AS purchase_amounts, paid AS purchase_sum, worth AS balance, worth - paid AS profit,
    if(units <> 0 AND abs(worth) >= 0.01, 100 * profit / nullif(paid, 0), NULL) AS profit_percentage,
    if(is_lump, NULL, paid / nullif(units, 0)) AS average_purchase_price
FROM totals LEFT JOIN assets USING (asset_name)
