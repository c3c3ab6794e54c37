-- uses: staged_rows
SELECT t.*
FROM trades AS t ANTI JOIN staged_rows AS s
    ON t.date = s.date AND t.asset_name IS NOT DISTINCT FROM s.asset_name
    AND t.price = s.price AND t.amounts = s.amounts
UNION ALL
SELECT s.* EXCLUDE (is_stored)
FROM staged_rows AS s LEFT JOIN trades AS t
    ON t.date = s.date AND t.asset_name IS NOT DISTINCT FROM s.asset_name
    AND t.price = s.price AND t.amounts = s.amounts
