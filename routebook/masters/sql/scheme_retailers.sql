SELECT DISTINCT t.instance, t.group_code, r.retailer_code,
    CASE WHEN m.is_included THEN 'True' ELSE 'False' END AS store_mapping,
    t.effective_from, t.effective_to
FROM product_terms t
JOIN mappings m ON m.instance = t.instance AND m.group_id = t.group_id
    AND m.map_type = 'APPLY' AND m.active
LEFT JOIN retailers r ON r.instance = m.instance AND r.retailer_id = m.retailer_id
WHERE t.term_type = 'SCHEME' AND t.active AND t.effective_to >= TIMESTAMP '2024-07-18'
