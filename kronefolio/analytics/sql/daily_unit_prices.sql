-- uses: stg_fx, current_assets, daily_closes
SELECT
    asset_name, main_group, stg_fx.date, usdnok, nokkrw,
    CASE currency WHEN 'NOK' THEN close WHEN 'USD' THEN close * usdnok WHEN 'KRW' THEN close / nullif(nokkrw, 0) END
        AS unit_price
FROM current_assets CROSS JOIN stg_fx
ASOF LEFT JOIN daily_closes ON symbol = asset_id AND daily_closes.date <= stg_fx.date
