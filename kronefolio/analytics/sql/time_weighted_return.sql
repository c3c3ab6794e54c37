-- uses: daily_factors
SELECT
    strategy_name, date_trunc('month', date)::DATE AS month,
    count(*) FILTER (active)::INT AS active_days,
    100 * (product(factor) - 1) AS return_percentage,
    product(product(factor)) OVER (PARTITION BY strategy_name ORDER BY month) AS growth
FROM daily_factors
GROUP BY strategy_name, month
