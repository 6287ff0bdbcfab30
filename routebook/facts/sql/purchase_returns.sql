SELECT DISTINCT h.instance, l.line_id, h.created_date::DATE AS business_date, c.center_code,
    c.warehouse_code, c.warehouse_salable, u.user_code, h.reference_no, h.doc_date,
    p.product_code, trunc(l.qty)::BIGINT AS qty, e.lov_code AS uom,
    round(l.unit_price, 2)::DECIMAL(18, 2) AS unit_price,
    round(l.line_value, 2)::DECIMAL(18, 2) AS line_value, l.note AS return_reason, h.active
FROM doc_headers h
JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
LEFT JOIN app_users u ON u.instance = h.instance AND u.user_id = h.user_id
LEFT JOIN products p ON p.instance = l.instance AND p.product_id = l.product_id
LEFT JOIN list_values e ON e.instance = l.instance AND e.lov_id = l.uom_id
    AND e.lov_type = 'PRODUCT_UOM' AND e.active = l.active
WHERE h.doc_type = 'RETURN' AND c.warehouse_code IS NOT NULL AND h.created_date IS NOT NULL
