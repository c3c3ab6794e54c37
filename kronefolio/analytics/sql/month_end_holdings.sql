-- uses: stg_fx, priced_trades, current_assets, daily_closes
WITH month_ends AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(date)), max(date)::TIMESTAMP, INTERVAL 1 MONTH)))
        AS month_end
    FROM trades
),
held AS (
    SELECT asset_name, month_end, sum(amounts)::BIGINT AS quantity, sum(value_nok) AS purchase_sum
    FROM priced_trades JOIN month_ends ON date <= month_end
    WHERE asset_name IS NOT NULL AND amounts <> 999999
    GROUP BY ALL
    HAVING quantity <> 0
)
SELECT
    held.*,
    CASE currency WHEN 'NOK' THEN close WHEN 'USD' THEN close * usdnok WHEN 'KRW' THEN close / nullif(nokkrw, 0) END
        * quantity AS balance
FROM held
LEFT JOIN current_assets USING (asset_name)
ASOF LEFT JOIN daily_closes ON symbol = asset_id AND daily_closes.date <= month_end
LEFT JOIN stg_fx ON stg_fx.date = least(month_end, (SELECT max(date) FROM fx_rates))
