-- uses: stg_fx, staged_rows, sync_transactions
WITH touched AS (
    SELECT asset_name, strategy_name, strategy_details FROM staged_rows
    UNION
    SELECT t.asset_name, t.strategy_name, t.strategy_details
    FROM trades AS t JOIN staged_rows AS s
        ON t.date = s.date AND t.asset_name IS NOT DISTINCT FROM s.asset_name
        AND t.price = s.price AND t.amounts = s.amounts
),
both_ledgers AS (
    SELECT
        *,
        CASE currency WHEN 'NOK' THEN price WHEN 'USD' THEN price * usdnok WHEN 'KRW' THEN price / nullif(nokkrw, 0) END
            * if(amounts = 999999, 1, amounts) AS value_nok
    FROM (SELECT *, false AS synced FROM trades UNION ALL SELECT *, true FROM sync_transactions)
    LEFT JOIN stg_fx USING (date)
)
SELECT
    asset_name, strategy_name, strategy_details,
    if(bool_or(amounts = 999999 AND NOT synced), 999999, sum(amounts) FILTER (NOT synced))::BIGINT AS old_amounts,
    sum(value_nok) FILTER (NOT synced) AS old_sum,
    if(bool_or(amounts = 999999 AND synced), 999999, sum(amounts) FILTER (synced))::BIGINT AS new_amounts,
    sum(value_nok) FILTER (synced) AS new_sum,
    CASE WHEN bool_and(synced) THEN 'added' WHEN bool_or(synced) THEN 'updated' ELSE 'removed' END AS change_kind
FROM both_ledgers AS b SEMI JOIN touched AS k
    ON b.asset_name IS NOT DISTINCT FROM k.asset_name AND b.strategy_name = k.strategy_name
    AND b.strategy_details IS NOT DISTINCT FROM k.strategy_details
GROUP BY asset_name, strategy_name, strategy_details
