WITH positions AS (
    FROM {stg_transactions}
    |> AGGREGATE
        bool_or(amounts = {lump}) AS is_lump,
        sum(amounts) AS units,
        sum(price * IF(amounts = {lump}, 1, amounts)) AS purchase_sum
        GROUP BY asset_name, strategy_name, strategy_details
    |> EXTEND pmod(xxhash64(strategy_details), 256) AS salt
),
-- Free-text notes can give an asset any number of positions. It is copied once for each salt that they have.
symbols AS (
    FROM positions
    |> SELECT DISTINCT asset_name, salt
    |> JOIN {stg_assets} USING (asset_name)
    |> SELECT asset_name, salt, asset_id
)
FROM positions
|> LEFT JOIN symbols USING (asset_name, salt)
|> SELECT
    asset_name, asset_id, strategy_name, strategy_details,
    IF(is_lump, {lump}, units) AS purchase_amounts,
    purchase_sum,
    IF(is_lump, NULL, try_divide(purchase_sum, units)) AS average_purchase_price
