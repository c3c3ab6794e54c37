WITH RECURSIVE pairs AS (
    SELECT asset_name, asset_id FROM trades UNION SELECT asset_name, asset_id FROM assets
),
links(kind, label, other_kind, other_label) AS (
    SELECT 'name', asset_name, 'id', asset_id FROM pairs UNION ALL SELECT 'id', asset_id, 'name', asset_name FROM pairs
),
reach(kind, label, member_kind, member) AS (
    SELECT kind, label, kind, label FROM links WHERE label IS NOT NULL
    UNION
    SELECT reach.kind, reach.label, other_kind, other_label
    FROM reach JOIN links ON links.kind = member_kind AND links.label = member
    WHERE other_label IS NOT NULL
)
SELECT
    kind, label,
    min(member) FILTER (member_kind = 'name') AS group_name,
    min(member) FILTER (member_kind = 'id') AS group_symbol,
    count(*) FILTER (member_kind = 'name') AS name_count,
    count(*) FILTER (member_kind = 'id') AS id_count
FROM reach
GROUP BY kind, label
