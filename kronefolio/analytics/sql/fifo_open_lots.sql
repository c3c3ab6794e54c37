-- uses: numbered_lots, current_assets
SELECT
    strategy_name, asset_name, date AS bought_on,
    sum(least(units, last_unit - ever_sold))::BIGINT AS open_units,
    sum(least(units, last_unit - ever_sold) * lot.price_nok) AS cost,
    open_units * a.price_nok AS balance,
    balance - cost AS unrealized_gain
FROM numbered_lots AS lot LEFT JOIN current_assets AS a USING (asset_name)
WHERE NOT is_sale AND last_unit > ever_sold
GROUP BY strategy_name, asset_name, date, a.price_nok
