SELECT DISTINCT t.instance, t.group_code, t.group_name, p.product_code, p.product_level,
    t.effective_from, t.effective_to, t.term_value AS discount, k.lov_code AS discount_type
FROM product_terms t
LEFT JOIN products p ON p.instance = t.instance AND p.product_id = t.product_id AND p.active
LEFT JOIN list_values k ON k.instance = t.instance AND k.lov_id = t.kind_id
    AND k.lov_type = 'DISCOUNT_TYPE' AND k.active
WHERE t.term_type = 'DISCOUNT' AND t.active AND t.effective_to >= TIMESTAMP '2024-07-18'
