-- uses: daily_strategy_value
SELECT
    today.strategy_name, today.date,
    (before.balance >= 0.01 AND before.balance + today.gain >= 0.01) IS TRUE AS active,
    if(active, 1 + today.gain / before.balance, 1) AS factor
FROM daily_strategy_value AS today
LEFT JOIN daily_strategy_value AS before ON before.strategy_name = today.strategy_name AND before.date = today.date - 1
