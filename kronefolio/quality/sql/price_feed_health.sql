-- uses: daily_returns
WITH received AS (
    SELECT symbol, count(*) AS bars, count(*) FILTER ((isfinite(close) AND close > 0) IS NOT TRUE) AS unusable_bars
    FROM price_bars
    GROUP BY symbol
)
SELECT
    symbol, bars, unusable_bars,
    count(date) AS priced_days,
    count(*) FILTER (abs(log_return) > 0.5) AS jumps,
    max(date - previous_date - 1)::INT AS longest_gap_days,
    max(date) AS last_close_date,
    ((SELECT max(ts)::DATE FROM price_bars) - max(date))::INT AS days_behind
FROM received LEFT JOIN daily_returns USING (symbol)
GROUP BY symbol, bars, unusable_bars
