-- uses: daily_unit_prices
WITH months AS (
    SELECT
        opened.asset_name, opened.main_group, opened.date + 1 AS month,
        opened.unit_price AS opening_price, closed.unit_price AS closing_price
    FROM daily_unit_prices AS opened
    JOIN daily_unit_prices AS closed
        ON closed.asset_name = opened.asset_name AND closed.date = last_day(opened.date + 1)
    WHERE opened.date = last_day(opened.date) AND opened.unit_price > 0 AND closed.unit_price > 0
),
held AS (
    SELECT
        strategy_name, month, main_group,
        sum(amounts) * opening_price AS opening, sum(amounts) * closing_price AS closing
    FROM trades JOIN months USING (asset_name)
    WHERE amounts <> 999999 AND date < month
    GROUP BY strategy_name, asset_name, month, main_group, opening_price, closing_price
    HAVING sum(amounts) > 0
),
cells AS (
    SELECT strategy_name, month, main_group, sum(opening) AS o, sum(closing) / sum(opening) AS growth
    FROM held GROUP BY ALL
),
by_strategy AS (SELECT strategy_name, month, sum(opening) AS o FROM held GROUP BY ALL),
by_group AS (SELECT month, main_group, sum(opening) AS o, sum(closing) / sum(opening) AS growth FROM held GROUP BY ALL),
whole AS (SELECT month, sum(opening) AS o, sum(closing) / sum(opening) AS growth FROM held GROUP BY ALL),
effects AS (
    SELECT
        strategy_name, month, main_group,
        coalesce(cells.o / by_strategy.o, 0) AS weight,
        by_group.o / whole.o AS portfolio_weight,
        (weight - portfolio_weight) * (by_group.growth - whole.growth) AS allocation,
        weight * (cells.growth - by_group.growth) AS selection
    FROM by_strategy JOIN by_group USING (month) JOIN whole USING (month)
    LEFT JOIN cells USING (strategy_name, month, main_group)
)
SELECT
    strategy_name, month, main_group, weight, portfolio_weight,
    if(abs(allocation) > 1e-9, allocation, 0) AS allocation_effect,
    if(abs(selection) > 1e-9, selection, 0) AS selection_effect
FROM effects
