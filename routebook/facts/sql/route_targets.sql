SELECT h.instance, h.doc_date::DATE AS business_date, l.line_id, c.center_code, r.route_code,
    e.lov_code AS kpi, l.line_value AS target_value, l.active, h.created_by,
    h.created_date::DATE AS created_day
FROM doc_headers h
JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
LEFT JOIN routes r ON r.instance = h.instance AND r.route_id = h.route_id
LEFT JOIN sales_centers c ON c.instance = r.instance AND c.sales_center_id = r.sales_center_id
LEFT JOIN list_values e ON e.instance = h.instance AND e.lov_id = h.type_id
    AND e.lov_type = 'TARGET_PARAMETERS' AND e.active = h.active
WHERE h.doc_type = 'TARGET' AND h.doc_date IS NOT NULL
