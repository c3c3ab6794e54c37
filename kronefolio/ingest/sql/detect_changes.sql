-- uses: latest_sheet_rows, keyed_trades
WITH compared AS (
    SELECT
        s.* EXCLUDE (exported_on, bad_column, export_ok),
        count(t.date) AS same_key,
        count(t.date) FILTER (t.version IS NOT DISTINCT FROM s.version) AS same_version
    FROM latest_sheet_rows AS s
    LEFT JOIN keyed_trades AS t
        ON t.date = s.date AND t.trimmed_name IS NOT DISTINCT FROM s.asset_name
        AND t.cents = round_even(s.price * 100, 0) AND t.amounts = s.amounts
    WHERE s.export_ok
    GROUP BY ALL
)
SELECT * EXCLUDE (same_key, same_version), if(same_key = 0, 'new', 'version') AS change_kind
FROM compared
WHERE same_version = 0
