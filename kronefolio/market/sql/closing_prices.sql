WITH asked AS (
    SELECT
        request_id, symbol,
        if(date_str SIMILAR TO '\d{4}-\d\d?-\d\d?' AND date_str >= '0001', try_cast(date_str AS DATE), NULL) AS date
    FROM price_requests
),
answers AS (
    SELECT symbol, ts::DATE AS date, first(close ORDER BY ts, close) AS close
    FROM price_bars
    WHERE NOT isnan(close)
    GROUP BY ALL
)
SELECT
    asked.*, close,
    if(asked.symbol IS NULL OR asked.date IS NULL, 'bad_request', if(close IS NULL, 'no_data', 'ok')) AS status
FROM asked LEFT JOIN answers USING (symbol, date)
