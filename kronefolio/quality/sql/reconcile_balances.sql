-- uses: status_by_assets, status_by_asset_groups, status_by_strategies
WITH totals AS (
    SELECT
        (SELECT sum(balance) FROM status_by_assets) AS sum_assets,
        (SELECT sum(balance) FROM status_by_asset_groups) AS sum_groups,
        (SELECT sum(balance) FROM status_by_strategies) AS sum_strategies
)
SELECT 'Sum mismatch between balance views' AS error_message, *
FROM totals
WHERE greatest(abs(sum_groups - sum_assets), abs(sum_strategies - sum_assets)) >= 0.01
