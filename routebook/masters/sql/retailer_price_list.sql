WITH RECURSIVE above(instance, location_id, path) AS (
    SELECT instance, lov_id, [lov_id] FROM list_values WHERE lov_type = 'LOCATION'
    UNION ALL
    SELECT a.instance, a.location_id, list_append(a.path, p.lov_id)
    FROM above a
    JOIN list_values e ON e.instance = a.instance AND e.lov_id = a.path[-1]
    JOIN list_values p ON p.instance = e.instance AND p.lov_id = e.lov_parent_id
        AND p.lov_type = 'LOCATION'
    WHERE NOT list_contains(a.path, p.lov_id)
), lists AS (
    FROM product_terms WHERE term_type = 'PRICE'
    QUALIFY row_number() OVER (PARTITION BY instance, group_id ORDER BY term_id) = 1
), winners AS (
    SELECT r.instance, r.retailer_id, m.mapping_id, m.group_id, g.group_code, g.group_name,
        coalesce(e.lov_code, 'ALL') AS location_code
    FROM retailers r
    JOIN mappings m ON m.instance = r.instance AND m.channel_id = r.format_channel_id
        AND m.map_type = 'APPLY' AND m.active
    JOIN list_values f ON f.instance = m.instance AND f.lov_id = m.channel_id
        AND f.lov_type = 'FORMAT_CHANNEL_TYPE' AND f.active
    JOIN lists g ON g.instance = m.instance AND g.group_id = m.group_id
    LEFT JOIN above a ON a.instance = r.instance AND a.location_id = r.location_id
        AND a.path[-1] = m.location_id
    LEFT JOIN list_values e ON e.instance = m.instance AND e.lov_id = m.location_id
    WHERE m.location_id IS NULL OR a.path IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY r.instance, r.retailer_id ORDER BY len(a.path) NULLS LAST, m.mapping_id DESC
    ) = 1
)
SELECT instance, retailer_id, retailer_code, mapping_id, group_id, group_code, group_name,
    location_code
FROM retailers LEFT JOIN winners USING (instance, retailer_id)
