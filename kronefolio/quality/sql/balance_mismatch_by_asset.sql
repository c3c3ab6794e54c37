-- uses: fct_status, status_by_assets
WITH positions AS (
    SELECT
        asset_name, sum(balance) AS position_balance,
        bool_or(purchase_amounts = 999999) AS is_lump, bool_or(balance = 999999) AS has_marker
    FROM fct_status
    GROUP BY asset_name
),
reported AS (SELECT asset_name, sum(balance) AS report_balance, count(*) AS entries FROM status_by_assets GROUP BY ALL)
SELECT
    asset_name, position_balance, report_balance, report_balance - position_balance AS difference,
    CASE WHEN entries > 1 THEN 'repeated_asset' WHEN is_lump THEN 'lump_sum' WHEN has_marker THEN 'marker_balance' END
        AS cause
FROM positions JOIN reported USING (asset_name)
WHERE cause IS NOT NULL AND abs(difference) >= 0.01
