-- uses: priced_trades
WITH months AS (
    SELECT
        strategy_name,
        unnest(generate_series(date_trunc('month', min(date)), max(date)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month
    FROM trades
    GROUP BY strategy_name
)
SELECT
    m.strategy_name, month, count(date) AS trade_count, count(date) - count(value_nok) AS unpriced_count,
    sum(greatest(value_nok, 0)) AS paid_in, sum(greatest(-value_nok, 0)) AS paid_out,
    sum(paid_in - paid_out) OVER (PARTITION BY m.strategy_name ORDER BY month) AS invested
FROM months AS m
LEFT JOIN priced_trades AS t ON t.strategy_name = m.strategy_name AND date_trunc('month', date) = month
GROUP BY m.strategy_name, month
