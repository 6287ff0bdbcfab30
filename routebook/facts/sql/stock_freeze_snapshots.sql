SELECT h.instance, h.doc_type, h.doc_date::DATE AS business_date, h.doc_date, c.center_code,
    r.route_code, p.product_code, l.unit_price, l.qty, l.line_value
FROM doc_headers h
JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
LEFT JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
LEFT JOIN routes r ON r.instance = h.instance AND r.route_id = h.route_id
LEFT JOIN products p ON p.instance = l.instance AND p.product_id = l.product_id
WHERE h.doc_type IN ('CENTER_FREEZE', 'VAN_FREEZE') AND h.doc_date IS NOT NULL
