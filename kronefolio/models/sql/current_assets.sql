-- uses: priced_assets
SELECT *, count(*) OVER (PARTITION BY asset_name) AS copies
FROM priced_assets
WHERE asset_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY asset_name
    ORDER BY
        updated_at DESC, price DESC, currency DESC, asset_id DESC NULLS LAST, main_group DESC,
        sub_group DESC NULLS LAST, sector DESC NULLS LAST, region DESC NULLS LAST, sub_region DESC NULLS LAST
) = 1
