WITH channels AS (
    SELECT m.instance, m.group_id, f.lov_code, f.lov_name
    FROM mappings m
    JOIN list_values f ON f.instance = m.instance AND f.lov_id = m.channel_id
        AND f.lov_type = 'FORMAT_CHANNEL_TYPE' AND f.active = m.active
    WHERE m.map_type = 'APPLY'
)
SELECT DISTINCT t.instance, t.group_code, t.group_name, k.lov_code AS discount_type,
    c.lov_code AS format_code, c.lov_name AS format_name, l.lov_code AS location_code,
    l.lov_name AS location_name, t.effective_to
FROM product_terms t
JOIN mappings m ON m.instance = t.instance AND m.group_id = t.group_id
    AND m.map_type = 'APPLY' AND m.active
JOIN list_values l ON l.instance = m.instance AND l.lov_id = m.location_id
    AND l.lov_type = 'LOCATION' AND l.active
LEFT JOIN channels c ON c.instance = t.instance AND c.group_id = t.group_id
LEFT JOIN list_values k ON k.instance = t.instance AND k.lov_id = t.kind_id
    AND k.lov_type = 'DISCOUNT_TYPE' AND k.active
WHERE t.term_type = 'DISCOUNT' AND t.active AND t.effective_to >= TIMESTAMP '2024-07-18'
