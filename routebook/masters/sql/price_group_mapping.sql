WITH price_lists AS (
    SELECT DISTINCT instance, group_id, group_code, group_name
    FROM product_terms WHERE term_type = 'PRICE'
)
SELECT m.instance, m.mapping_id, g.group_code, g.group_name,
    coalesce(l.lov_code, 'ALL') AS location_code, f.lov_code AS format_code,
    f.lov_name AS format_name, 0 AS row_id, m.modified_date
FROM mappings m
JOIN price_lists g ON g.instance = m.instance AND g.group_id = m.group_id
JOIN list_values f ON f.instance = m.instance AND f.lov_id = m.channel_id
    AND f.lov_type = 'FORMAT_CHANNEL_TYPE' AND f.active
LEFT JOIN list_values l ON l.instance = m.instance AND l.lov_id = m.location_id
    AND l.lov_type = 'LOCATION'
WHERE m.map_type = 'APPLY' AND m.active
