-- uses: daily_closes
WITH calendar AS (
    SELECT symbol, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily_closes
    GROUP BY symbol
)
SELECT calendar.*, close, (calendar.date - c.date)::INT AS age_days
FROM calendar ASOF JOIN daily_closes AS c ON calendar.symbol = c.symbol AND calendar.date >= c.date
