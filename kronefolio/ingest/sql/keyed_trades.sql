SELECT
    *,
    regexp_replace(asset_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS trimmed_name,
    round_even(price * 100, 0) AS cents
FROM trades
