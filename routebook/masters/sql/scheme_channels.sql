SELECT DISTINCT t.instance, t.group_code, t.group_name, f.lov_code AS format_code,
    f.lov_name AS format_name, t.effective_to::DATE AS ends_on
FROM product_terms t
JOIN mappings m ON m.instance = t.instance AND m.group_id = t.group_id
    AND m.map_type = 'APPLY' AND m.active = t.active
JOIN list_values f ON f.instance = m.instance AND f.lov_id = m.channel_id
    AND f.lov_type = 'FORMAT_CHANNEL_TYPE' AND f.active = m.active
WHERE t.term_type = 'SCHEME' AND t.effective_to >= TIMESTAMP '2024-07-18'
