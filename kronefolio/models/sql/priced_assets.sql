WITH newest AS (SELECT * FROM fx_rates ORDER BY date DESC, usdnok DESC, nokkrw DESC LIMIT 1)
SELECT
    *,
    CASE currency
        WHEN 'NOK' THEN price
        WHEN 'USD' THEN price * (SELECT usdnok FROM newest)
        WHEN 'KRW' THEN price / (SELECT nullif(nokkrw, 0) FROM newest)
    END AS price_nok
FROM assets
