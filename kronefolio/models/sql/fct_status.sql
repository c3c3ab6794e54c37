-- uses: int_purchase, priced_assets
SELECT
    int_purchase.* EXCLUDE (average_purchase_price),
    price_nok * if(purchase_amounts = 999999, 1, purchase_amounts) AS balance
FROM int_purchase LEFT JOIN priced_assets USING (asset_name)
