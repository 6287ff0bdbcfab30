SELECT DISTINCT t.instance, t.group_code, t.group_name, t.effective_from, t.effective_to,
    r.retailer_code, r.retailer_name, k.lov_code AS discount_type
FROM product_terms t
LEFT JOIN mappings m ON m.instance = t.instance AND m.group_id = t.group_id
    AND m.map_type = 'APPLY' AND m.active
LEFT JOIN retailers r ON r.instance = m.instance AND r.retailer_id = m.retailer_id AND r.active
LEFT JOIN list_values k ON k.instance = t.instance AND k.lov_id = t.kind_id
    AND k.lov_type = 'DISCOUNT_TYPE' AND k.active
WHERE t.term_type = 'DISCOUNT' AND t.active AND t.effective_to >= TIMESTAMP '2024-07-18'
