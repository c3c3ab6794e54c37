SELECT date, asset_name, price, amounts, count(*) AS copies, count(DISTINCT trades) AS variants
FROM trades
GROUP BY ALL
HAVING copies > 1
