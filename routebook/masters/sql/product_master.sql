WITH smallest AS (
    SELECT instance, product_id, min(pack_size) AS pack_size
    FROM mappings WHERE map_type = 'PACK' AND active AND lov_id <> 860 GROUP BY ALL
)
SELECT p.instance, p.product_id, p.product_code, p.full_description, p.bar_code,
    co.product_code AS company_code, br.product_code AS brand_code,
    ca.product_code AS category_code, se.product_code AS segment_code,
    li.product_code AS line_code, 'PIECE' AS base_uom,
    CASE WHEN se.full_description = 'Envase' OR m.pack_size IS NULL THEN 0
        ELSE m.pack_size END AS pack1_size,
    CASE WHEN s.pack_size = m.pack_size THEN 0 ELSE s.pack_size END AS pack2_size,
    t.term_value AS piece_price, tr.product_code AS tray_code, p.active
FROM products p
LEFT JOIN mappings m ON m.instance = p.instance AND m.product_id = p.product_id
    AND m.map_type = 'PACK' AND m.active AND m.lov_id = 861
LEFT JOIN smallest s ON s.instance = p.instance AND s.product_id = p.product_id
LEFT JOIN product_terms t ON t.instance = p.instance AND t.product_id = p.product_id
    AND t.term_type = 'PRICE' AND t.active AND t.group_id = 1 AND t.uom_id = 860
    AND t.effective_to IS NULL
LEFT JOIN products tr ON tr.instance = p.instance AND tr.product_id = p.tray_product_id
LEFT JOIN products li ON li.instance = p.instance AND li.product_id = p.parent_product_id
    AND li.active AND li.product_level = 4
LEFT JOIN products se ON se.instance = p.instance AND se.product_id = li.parent_product_id
    AND se.active AND se.product_level = 3
LEFT JOIN products ca ON ca.instance = p.instance AND ca.product_id = se.parent_product_id
    AND ca.active AND ca.product_level = 2
LEFT JOIN products br ON br.instance = p.instance AND br.product_id = ca.parent_product_id
    AND br.active AND br.product_level = 1
LEFT JOIN products co ON co.instance = p.instance AND co.product_id = br.parent_product_id
    AND co.active AND co.product_level = 6
WHERE p.product_level = 5
