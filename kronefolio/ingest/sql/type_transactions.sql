WITH cells AS (
    SELECT
        sheet_id, exported_on, row_no,
        regexp_replace(COLUMNS(* EXCLUDE (sheet_id, exported_on, row_no)), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
            .nullif('')
    FROM trade_sheet
),
typed AS (
    SELECT
        * REPLACE (
            if(date SIMILAR TO '\d{4}/\d\d?/\d\d?' AND date >= '0001', try_strptime(date, '%Y/%m/%d'), NULL)::DATE
                AS date,
            try_cast(regexp_extract(price, '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS price,
            try_cast(regexp_extract(amounts, '^([+-]?\d+)(\.\d+)?$', 1) AS BIGINT) AS amounts,
            try_cast(regexp_extract(version, '^([+-]?\d+)(\.\d+)?$', 1) AS BIGINT) AS version
        ),
        cells.version IS NOT NULL AS has_version
    FROM cells
),
judged AS (
    SELECT
        * EXCLUDE (has_version),
        CASE
            WHEN date IS NULL THEN 'date'
            WHEN price IS NULL THEN 'price'
            WHEN currency IS NULL THEN 'currency'
            WHEN amounts IS NULL THEN 'amounts'
            WHEN strategy_name IS NULL THEN 'strategy_name'
            WHEN has_version AND version IS NULL THEN 'version'
        END AS bad_column
    FROM typed
)
SELECT *, count(bad_column) OVER (PARTITION BY sheet_id, exported_on) = 0 AS export_ok FROM judged
