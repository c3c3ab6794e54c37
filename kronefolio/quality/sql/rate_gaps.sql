WITH gaps AS (
    SELECT date + 1 AS gap_start, lead(date) OVER (ORDER BY date) - 1 AS gap_end
    FROM (SELECT DISTINCT date FROM fx_rates)
    QUALIFY gap_start <= gap_end
),
days AS (SELECT *, unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY)) AS day FROM gaps)
SELECT
    gap_start, gap_end,
    count(*)::INT AS missing_days,
    count(*) FILTER (isodow(day) <= 5)::INT AS missing_weekdays,
    (SELECT count(*) FROM trades WHERE currency IN ('USD', 'KRW') AND date BETWEEN gap_start AND gap_end)
        AS foreign_trades
FROM days
GROUP BY gap_start, gap_end
HAVING missing_weekdays > 0
