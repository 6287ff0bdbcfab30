SELECT DISTINCT t.instance, k.lov_code AS tagging_type, t.group_code, t.group_name,
    p.product_code, f.lov_code AS format_code, t.effective_from, t.effective_to
FROM product_terms t
JOIN list_values k ON k.instance = t.instance AND k.lov_id = t.kind_id AND k.active
LEFT JOIN products p ON p.instance = t.instance AND p.product_id = t.product_id AND p.active
LEFT JOIN mappings m ON m.instance = t.instance AND m.group_id = t.group_id
    AND m.map_type = 'APPLY' AND m.active
LEFT JOIN list_values f ON f.instance = m.instance AND f.lov_id = m.channel_id
    AND f.lov_type = 'FORMAT_CHANNEL_TYPE' AND f.active
WHERE t.term_type = 'TAGGING' AND t.active
    AND (k.lov_code = 'INVSPLIT' AND f.lov_code IS NOT NULL
        OR k.lov_code = 'MENU_STK_O' AND t.instance = 'National')
