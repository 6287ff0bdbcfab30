SELECT t.instance, t.group_code, t.group_name, k.lov_code AS tagging_type, p.product_code,
    p.full_description, t.effective_from, t.effective_to, l.lov_code AS location_code,
    s.lov_code AS segment_code
FROM product_terms t
JOIN list_values k ON k.instance = t.instance AND k.lov_id = t.kind_id
LEFT JOIN products p ON p.instance = t.instance AND p.product_id = t.product_id
LEFT JOIN mappings a ON a.instance = t.instance AND a.group_id = t.group_id
    AND a.map_type = 'APPLY' AND a.location_id IS NOT NULL
LEFT JOIN mappings b ON b.instance = t.instance AND b.group_id = t.group_id
    AND b.map_type = 'APPLY' AND b.lov_id IS NOT NULL
LEFT JOIN list_values l ON l.instance = t.instance AND l.lov_id = a.location_id
    AND l.lov_type = 'LOCATION'
LEFT JOIN list_values s ON s.instance = t.instance AND s.lov_id = b.lov_id
    AND s.lov_type = 'RETAILER_SEGMENT_TYPE' AND s.active
WHERE t.term_type = 'TAGGING' AND t.active AND k.lov_code IN ('MUST_SELL', 'FOCUS')
