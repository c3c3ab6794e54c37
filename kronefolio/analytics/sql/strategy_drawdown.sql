-- uses: daily_factors
WITH levels AS (
    SELECT strategy_name, date, product(factor) OVER (PARTITION BY strategy_name ORDER BY date) AS level
    FROM daily_factors
),
falls AS (
    SELECT *, max(level) OVER (PARTITION BY strategy_name ORDER BY date) AS peak, 1 - level / peak AS drawdown
    FROM levels
),
worst AS (SELECT strategy_name, max(drawdown) AS deepest FROM falls GROUP BY ALL HAVING deepest > 1e-9),
troughs AS (
    SELECT strategy_name, deepest, min(date) AS trough_date, arg_min(peak, date) AS high
    FROM falls JOIN worst USING (strategy_name)
    WHERE drawdown >= deepest - 1e-9
    GROUP BY ALL
)
SELECT
    strategy_name, coalesce(deepest, 0) AS max_drawdown,
    min(date) FILTER (level >= high - 1e-9) AS peak_date,
    trough_date,
    min(date) FILTER (level >= high - 1e-9 AND date > trough_date) AS recovery_date
FROM levels LEFT JOIN troughs USING (strategy_name)
GROUP BY ALL
