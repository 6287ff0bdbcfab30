SELECT h.instance, h.status, h.delivery_date::DATE AS business_date, c.center_code, u.user_code,
    r.route_code, r.cost_center, h.reference_no, h.submitted_date, p.product_code,
    trunc(l.qty::DECIMAL(28, 4) * l.conversion_qty)::BIGINT AS pieces,
    round(t.term_value, 2)::DECIMAL(18, 2) AS base_price,
    round(l.qty::DECIMAL(28, 4) * l.conversion_qty * t.term_value, 2)::DECIMAL(28, 2) AS order_value
FROM doc_headers h
JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
JOIN app_users u ON u.instance = h.instance AND u.user_id = h.user_id
JOIN routes r ON r.instance = u.instance AND r.route_id = u.route_id
    AND r.sales_center_id = h.sales_center_id
LEFT JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
LEFT JOIN products p ON p.instance = l.instance AND p.product_id = l.product_id
LEFT JOIN product_terms t ON t.instance = p.instance AND t.product_id = p.product_id
    AND t.term_type = 'PRICE' AND t.group_id = 1 AND t.uom_id = 860
WHERE h.doc_type = 'PROPOSAL' AND h.status IN ('S', 'A') AND r.route_code <> 'NULL'
    AND h.delivery_date IS NOT NULL
