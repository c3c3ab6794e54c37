WITH stored AS (
    SELECT * FROM fx_rates QUALIFY row_number() OVER (PARTITION BY date ORDER BY usdnok DESC, nokkrw DESC) = 1
),
calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM stored
)
SELECT calendar.date, usdnok, nokkrw
FROM calendar ASOF JOIN stored ON calendar.date >= stored.date
