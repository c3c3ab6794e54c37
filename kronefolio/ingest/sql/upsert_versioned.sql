-- uses: load_records
WITH newest AS (
    SELECT * EXCLUDE (record_id, load_id)
    FROM load_records
    QUALIFY record_id = max(record_id) OVER (PARTITION BY date, asset_name, price, amounts)
),
paired AS (
    SELECT
        t AS stored_row, r AS record_row,
        CASE
            WHEN t.date IS NULL THEN 'inserted'
            WHEN r.date IS NOT NULL AND r.version IS DISTINCT FROM t.version THEN 'updated'
            ELSE 'kept'
        END AS action
    FROM trades AS t FULL JOIN newest AS r
        ON t.date = r.date AND t.asset_name IS NOT DISTINCT FROM r.asset_name
        AND t.price = r.price AND t.amounts = r.amounts
)
SELECT unnest(if(action = 'kept', stored_row, record_row)), action FROM paired
