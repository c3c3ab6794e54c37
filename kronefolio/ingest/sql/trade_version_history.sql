-- uses: type_transactions
WITH exports AS (
    SELECT DISTINCT sheet_id, exported_on, dense_rank() OVER (PARTITION BY sheet_id ORDER BY exported_on) AS export_no
    FROM type_transactions
    WHERE export_ok
),
sightings AS (
    SELECT sheet_id, export_no, exported_on, date, asset_name, price, amounts, version
    FROM type_transactions JOIN exports USING (sheet_id, exported_on)
    QUALIFY row_no = max(row_no) OVER (PARTITION BY sheet_id, export_no, date, asset_name, price, amounts)
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY sheet_id, date, asset_name, price, amounts, version ORDER BY export_no)
            - export_no AS island
    FROM sightings
),
runs AS (
    SELECT
        sheet_id, date, asset_name, price, amounts, version,
        min(exported_on) AS valid_from, max(export_no) AS last_no
    FROM islands
    GROUP BY sheet_id, date, asset_name, price, amounts, version, island
)
SELECT
    r.* EXCLUDE (version, last_no), e.exported_on AS valid_to, r.version,
    CASE WHEN s.sheet_id IS NOT NULL THEN 'version' WHEN e.sheet_id IS NOT NULL THEN 'removed' END AS ended_by
FROM runs AS r
LEFT JOIN exports AS e ON e.sheet_id = r.sheet_id AND e.export_no = r.last_no + 1
LEFT JOIN sightings AS s
    ON s.sheet_id = r.sheet_id AND s.export_no = r.last_no + 1 AND s.date = r.date
    AND s.asset_name IS NOT DISTINCT FROM r.asset_name AND s.price = r.price AND s.amounts = r.amounts
