-- uses: priced_trades
SELECT
    date - (isodow(date) - 1)::INT AS week_start, strategy_name, currency,
    count(*) AS trade_count, count(*) - count(value_nok) AS unpriced_count,
    sum(greatest(value_nok, 0)) AS bought, sum(greatest(-value_nok, 0)) AS sold
FROM priced_trades
GROUP BY ALL
