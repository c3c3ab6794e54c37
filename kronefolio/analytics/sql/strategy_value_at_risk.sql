-- uses: weighted_holdings, daily_returns
WITH moves AS (SELECT * FROM daily_returns WHERE usable),
losses AS (
    SELECT
        strategy_name, sum(balance) AS covered, sum(balance * (1 - exp(coalesce(log_return, 0)))) AS loss,
        count(*) OVER (PARTITION BY strategy_name) AS market_days,
        row_number() OVER (PARTITION BY strategy_name ORDER BY loss DESC) AS nth
    FROM weighted_holdings AS h
    CROSS JOIN (SELECT DISTINCT date FROM moves) AS market
    LEFT JOIN moves ON moves.symbol = h.asset_id AND moves.date = market.date
    WHERE h.asset_id IN (SELECT symbol FROM moves)
    GROUP BY strategy_name, market.date
)
SELECT
    strategy_name, max(covered) AS covered_balance, market_days,
    min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
FROM losses
WHERE nth <= ceil(market_days / 20)
GROUP BY strategy_name, market_days
