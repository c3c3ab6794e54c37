-- uses: status_by_assets
SELECT
    CASE
        WHEN grouping(sector) = 0 THEN 'sector'
        WHEN grouping(sub_group) = 0 THEN 'sub_group'
        WHEN grouping(main_group) = 0 THEN 'main_group'
        WHEN grouping(sub_region) = 0 THEN 'sub_region'
        WHEN grouping(region) = 0 THEN 'region'
        ELSE 'total'
    END AS level,
    main_group, sub_group, sector, region, sub_region,
    count(*) AS asset_rows, sum(purchase_sum) AS purchase_sum, sum(balance) AS balance, sum(profit) AS profit,
    100 * sum(balance) / (SELECT nullif(sum(balance), 0) FROM status_by_assets) AS balance_percentage
FROM status_by_assets
GROUP BY GROUPING SETS (ROLLUP (main_group, sub_group, sector), (region), (region, sub_region))
