SELECT DISTINCT t.instance, t.group_code, f.lov_code AS format_code, l.lov_code AS location_code,
    m.modified_date
FROM product_terms t
JOIN list_values k ON k.instance = t.instance AND k.lov_id = t.kind_id AND k.active
JOIN products p ON p.instance = t.instance AND p.product_id = t.product_id AND p.active
JOIN mappings m ON m.instance = t.instance AND m.group_id = t.group_id
    AND m.map_type = 'APPLY' AND m.active
JOIN retailers r ON r.instance = m.instance AND r.retailer_id = m.retailer_id AND r.active
JOIN list_values f ON f.instance = m.instance AND f.lov_parent_id = m.channel_id AND f.active
JOIN list_values l ON l.instance = m.instance AND l.lov_parent_id = m.location_id AND l.active
WHERE t.term_type = 'DISCOUNT' AND t.active AND k.lov_code = 'BILL' AND p.product_level = 5
    AND year(t.effective_from) NOT BETWEEN 2016 AND 2021
