-- uses: daily_closes
SELECT
    c.*,
    p.date AS previous_date,
    ln(c.close / p.close) AS log_return,
    coalesce(c.date - p.date <= 7 AND abs(log_return) <= 0.5, false) AS usable
FROM daily_closes AS c ASOF LEFT JOIN daily_closes AS p ON c.symbol = p.symbol AND c.date > p.date
