SELECT
    date_trunc('month', date)::DATE AS month,
    count(*) AS trade_count,
    count(*) - count(asset_name) AS unnamed_count,
    count(*) FILTER (amounts = 999999) AS lump_count,
    count(DISTINCT asset_name) AS asset_count,
    sum(if(amounts = 999999, 0, amounts))::BIGINT AS net_units,
    min(date) AS first_date,
    max(date) AS last_date
FROM trades
GROUP BY month
