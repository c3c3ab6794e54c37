SELECT symbol, ts::DATE AS date, close
FROM price_bars
WHERE isfinite(close) AND close > 0
QUALIFY row_number() OVER (PARTITION BY symbol, ts::DATE ORDER BY ts, close) = 1
