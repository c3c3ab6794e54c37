-- uses: position_totals
SELECT
    asset_name, asset_id, strategy_name, strategy_details, purchase_amounts, purchase_sum,
    if(is_lump, NULL, purchase_sum / nullif(purchase_amounts, 0)) AS average_purchase_price
FROM position_totals LEFT JOIN assets USING (asset_name)
