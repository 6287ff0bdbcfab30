SELECT h.instance, h.rejection_date::DATE AS business_date, c.center_code, r.route_code,
    h.reference_no, h.rejection_date, p.product_code, l.missing_qty, 0 AS cold_qty, 0 AS damage_qty
FROM doc_headers h
LEFT JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
    AND l.missing_qty IS NOT NULL
LEFT JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
LEFT JOIN routes r ON r.instance = h.instance AND r.route_id = h.route_id
    AND r.sales_center_id = h.sales_center_id
LEFT JOIN products p ON p.instance = l.instance AND p.product_id = l.product_id
    AND p.product_level = 5
WHERE h.doc_type = 'LOAD' AND h.status = 'A' AND h.rejection_date IS NOT NULL
