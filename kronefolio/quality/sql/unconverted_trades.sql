-- uses: priced_trades
SELECT
    * EXCLUDE (price_nok, value_nok),
    CASE
        WHEN currency NOT IN ('NOK', 'USD', 'KRW') THEN 'unknown_currency'
        WHEN NOT EXISTS (FROM fx_rates) THEN 'no_rates'
        WHEN date < (SELECT min(date) FROM fx_rates) THEN 'before_first_rate'
        WHEN date > (SELECT max(date) FROM fx_rates) THEN 'after_last_rate'
        ELSE 'zero_rate'
    END AS cause
FROM priced_trades
WHERE price_nok IS NULL
