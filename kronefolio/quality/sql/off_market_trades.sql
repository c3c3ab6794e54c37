-- uses: daily_closes
SELECT
    t.date, asset_name, asset_id, strategy_name, price, amounts, c.date AS close_date, close, price / close AS ratio
FROM trades AS t ASOF JOIN daily_closes AS c ON c.symbol = t.asset_id AND c.date <= t.date
WHERE amounts <> 999999 AND t.date - c.date <= 7 AND (ratio < 0.8 OR ratio > 1.25)
