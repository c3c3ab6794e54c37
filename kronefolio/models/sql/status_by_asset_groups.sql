-- uses: status_by_assets
WITH totals AS (
    SELECT main_group, sum(purchase_sum) AS paid, sum(balance) AS worth, sum(profit) AS earned
    FROM status_by_assets
    GROUP BY main_group
)
SELECT
    main_group AS asset_main_group, paid AS purchase_sum, worth AS balance,
    100 * worth / (SELECT nullif(sum(worth), 0) FROM totals) AS balance_percentage,
    earned AS profit,
    if(abs(worth) >= 0.01, 100 * (worth - paid) / nullif(paid, 0), NULL) AS profit_percentage
FROM totals
