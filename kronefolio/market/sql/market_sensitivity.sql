-- uses: daily_returns
WITH points AS (
    SELECT symbol, log_return AS y, avg(log_return) OVER (PARTITION BY date) AS x FROM daily_returns WHERE usable
)
SELECT
    symbol,
    count(*) AS return_count,
    if(count(DISTINCT x) > 1, avg(y) - avg(x) * covar_pop(x, y) / var_pop(x), NULL) AS alpha,
    if(count(DISTINCT x) > 1, covar_pop(x, y) / var_pop(x), NULL) AS beta,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y) ** 2, NULL) AS r_squared
FROM points
GROUP BY symbol
HAVING count(*) >= 60
