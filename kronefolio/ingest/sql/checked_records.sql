WITH documents AS (
    SELECT record_id, load_id, if(json_valid(body), body, 'null')::JSON AS doc FROM trade_records
)
SELECT
    record_id, load_id,
    try_cast(regexp_extract(doc ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
    doc ->> 'asset_name' AS asset_name,
    doc ->> 'asset_id' AS asset_id,
    try_cast(doc ->> 'price' AS DOUBLE) AS price,
    doc ->> 'currency' AS currency,
    try_cast(doc ->> 'amounts' AS BIGINT) AS amounts,
    doc ->> 'strategy_name' AS strategy_name,
    doc ->> 'strategy_details' AS strategy_details,
    try_cast(doc ->> 'version' AS BIGINT) AS version,
    coalesce(
        date IS NOT NULL AND currency IS NOT NULL AND strategy_name IS NOT NULL
        AND json_type(doc, 'price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND json_type(doc, 'amounts') LIKE '%BIGINT' AND amounts IS NOT NULL
        AND ((doc ->> 'version') IS NULL OR json_type(doc, 'version') LIKE '%BIGINT' AND version IS NOT NULL),
        false
    ) AS is_valid
FROM documents
