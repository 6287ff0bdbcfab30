SELECT h.instance, c.center_code, r.route_code, h.reference_no, h.doc_date, h.submitted_date,
    p.product_code, p.short_description, h.doc_date::DATE AS business_date,
    coalesce(sum(l.qty) FILTER (upper(e.lov_name) = 'TRAY'), 0)::DECIMAL(28, 4) AS tray,
    coalesce(sum(l.qty) FILTER (upper(e.lov_name) = 'BAG'), 0)::DECIMAL(28, 4) AS bag,
    coalesce(sum(l.qty) FILTER (upper(e.lov_name) = 'PIECE'), 0)::DECIMAL(28, 4) AS piece,
    coalesce(sum(l.line_value), 0)::DECIMAL(28, 4) AS load_value
FROM doc_headers h
LEFT JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
LEFT JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
LEFT JOIN routes r ON r.instance = h.instance AND r.route_id = h.route_id
    AND r.sales_center_id = h.sales_center_id
LEFT JOIN products p ON p.instance = l.instance AND p.product_id = l.product_id
    AND p.product_level = 5
LEFT JOIN list_values e ON e.instance = l.instance AND e.lov_id = l.uom_id
    AND e.lov_type = 'PRODUCT_UOM'
WHERE h.doc_type = 'LOAD' AND h.status = 'A' AND h.doc_date IS NOT NULL
GROUP BY ALL
