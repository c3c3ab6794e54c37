-- uses: daily_closes
SELECT
    latest.*, before.date AS previous_date, before.close AS previous_close,
    100 * (latest.close - before.close) / before.close AS change_percentage
FROM (FROM daily_closes QUALIFY date = max(date) OVER (PARTITION BY symbol)) AS latest
ASOF LEFT JOIN daily_closes AS before ON before.symbol = latest.symbol AND before.date < latest.date
