-- uses: numbered_lots
WITH matches AS (
    SELECT
        s.strategy_name, s.asset_name, year(s.date) AS sale_year, s.price_nok AS sold_at, b.price_nok AS bought_at,
        least(s.last_unit, b.last_unit) - greatest(s.last_unit - s.units, b.last_unit - b.units) AS matched
    FROM numbered_lots AS s JOIN numbered_lots AS b USING (strategy_name, asset_name)
    WHERE s.is_sale AND NOT b.is_sale AND matched > 0
    UNION ALL BY NAME
    SELECT strategy_name, asset_name, year(date) AS sale_year, units AS sold FROM numbered_lots WHERE is_sale
)
SELECT
    strategy_name, asset_name, sale_year::INT AS sale_year,
    sum(sold)::BIGINT AS sold_units,
    (sold_units - coalesce(sum(matched), 0))::BIGINT AS unmatched_units,
    coalesce(sum(matched * sold_at), 0) AS proceeds,
    coalesce(sum(matched * bought_at), 0) AS cost,
    proceeds - cost AS realized_gain
FROM matches
GROUP BY strategy_name, asset_name, sale_year
