-- uses: stg_fx
SELECT
    trades.*,
    CASE currency WHEN 'NOK' THEN price WHEN 'USD' THEN price * usdnok WHEN 'KRW' THEN price / nullif(nokkrw, 0) END
        AS price_nok,
    price_nok * if(amounts = 999999, 1, amounts) AS value_nok
FROM trades LEFT JOIN stg_fx USING (date)
