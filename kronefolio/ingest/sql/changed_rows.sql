-- uses: detect_changes
SELECT
    c.*,
    EXISTS (
        FROM trades AS t
        WHERE t.date = c.date AND t.asset_name IS NOT DISTINCT FROM c.asset_name
            AND t.price = c.price AND t.amounts = c.amounts
    ) AS is_stored,
    count(*) OVER (PARTITION BY date, asset_name, price, amounts) AS claims
FROM detect_changes AS c
