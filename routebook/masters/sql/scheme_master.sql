SELECT DISTINCT t.instance, t.group_id, t.group_code, t.group_name, k.lov_code AS scheme_type,
    t.effective_from, t.effective_to,
    CASE WHEN t.active THEN p.product_code END AS product_code,
    CASE WHEN t.active THEN t.buy_qty END AS buy_qty,
    CASE WHEN t.active THEN t.get_qty END AS get_qty, t.active
FROM product_terms t
LEFT JOIN products p ON p.instance = t.instance AND p.product_id = t.product_id
    AND p.active AND p.product_level = 5
LEFT JOIN list_values k ON k.instance = t.instance AND k.lov_id = t.kind_id
WHERE t.term_type = 'SCHEME' AND t.effective_to >= TIMESTAMP '2024-07-18'
