-- uses: keyed_trades, latest_sheet_rows, detect_changes
WITH unclaimed AS (
    SELECT t.*
    FROM keyed_trades AS t ANTI JOIN latest_sheet_rows AS s
        ON s.bad_column IS NULL AND t.date = s.date AND t.trimmed_name IS NOT DISTINCT FROM s.asset_name
        AND t.cents = round_even(s.price * 100, 0) AND t.amounts = s.amounts
)
SELECT
    s.sheet_id, s.row_no, s.date, s.asset_name, s.strategy_name, s.price, s.amounts,
    t.price AS stored_price, t.amounts AS stored_amounts, count(*) AS stored_rows
FROM detect_changes AS s JOIN unclaimed AS t USING (date, asset_name, strategy_name)
WHERE s.change_kind = 'new' AND (t.price = s.price OR t.amounts = s.amounts)
GROUP BY ALL
