-- uses: priced_assets
SELECT * EXCLUDE (price, currency, updated_at, price_nok), price_nok AS price, currency AS original_currency, updated_at
FROM priced_assets
