-- uses: daily_returns
SELECT
    symbol, date,
    count(*) OVER period AS return_count,
    if(return_count >= 20, stddev_samp(log_return) OVER period * sqrt(252), NULL) AS volatility,
    if(return_count >= 20, exp(sum(log_return) OVER period), NULL) AS growth
FROM daily_returns
WHERE usable
WINDOW period AS (PARTITION BY symbol ORDER BY date RANGE BETWEEN INTERVAL 89 DAY PRECEDING AND CURRENT ROW)
