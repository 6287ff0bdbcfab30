SELECT t.instance, t.term_id, t.group_code, p.product_code, p.full_description,
    t.effective_from, t.term_value AS piece_price
FROM product_terms t
JOIN products p ON p.instance = t.instance AND p.product_id = t.product_id AND p.active
WHERE t.term_type = 'PRICE' AND t.active AND t.uom_id = 860 AND t.effective_to IS NULL
    AND t.term_value IS NOT NULL AND t.group_code <> 'Default'
