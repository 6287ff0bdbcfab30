SELECT m.instance, e.lov_code AS route_type, p.product_code, p.full_description, p.product_level,
    m.sequence_no, max(m.modified_date) AS last_modified
FROM mappings m
JOIN list_values e ON e.instance = m.instance AND e.lov_id = m.lov_id
    AND e.lov_type = 'ROUTE_TYPE' AND e.active
LEFT JOIN products p ON p.instance = m.instance AND p.product_id = m.product_id
WHERE m.map_type = 'ROUTE_TYPE_PRODUCT' AND m.active
GROUP BY ALL
