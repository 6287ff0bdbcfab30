SELECT DISTINCT t.instance, t.group_name, p.product_code, p.product_level,
    l.lov_name AS location_name, t.effective_from, t.effective_to
FROM product_terms t
JOIN products p ON p.instance = t.instance AND p.product_id = t.product_id
LEFT JOIN mappings m ON m.instance = t.instance AND m.group_id = t.group_id
    AND m.map_type = 'APPLY'
LEFT JOIN list_values l ON l.instance = m.instance AND l.lov_id = m.location_id
    AND l.lov_type = 'LOCATION'
WHERE t.term_type = 'TAX' AND t.active AND p.product_level IS NOT NULL
