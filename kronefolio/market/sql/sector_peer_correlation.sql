-- uses: daily_returns
WITH members AS (
    SELECT DISTINCT sector, symbol, date, log_return
    FROM assets JOIN daily_returns ON symbol = asset_id
    WHERE usable AND sector IS NOT NULL
),
pairs AS (
    SELECT a.sector, a.symbol, b.symbol AS peer_symbol, count(*) AS common_days, corr(a.log_return, b.log_return) AS r
    FROM members AS a JOIN members AS b ON a.sector = b.sector AND a.date = b.date AND a.symbol <> b.symbol
    GROUP BY a.sector, a.symbol, b.symbol
    HAVING count(*) >= 60 AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
)
SELECT
    sector, symbol,
    row_number() OVER (PARTITION BY sector, symbol ORDER BY round(r, 9) DESC, peer_symbol)::INT AS place,
    peer_symbol, common_days, r AS correlation
FROM pairs
QUALIFY place <= 3
