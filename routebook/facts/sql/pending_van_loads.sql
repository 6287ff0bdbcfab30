SELECT h.instance, h.submitted_date::DATE AS business_date, c.center_code, r.route_code,
    h.reference_no, 'Cargo pendiente' AS status,
    CASE WHEN u.active THEN u.employee_code END AS seller_code, s.user_code AS supervisor_code,
    s.first_name || ' ' || s.last_name AS supervisor_name, p.product_code,
    e.lov_name AS unit_name, l.qty, l.unit_price, l.line_value
FROM doc_headers h
JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
LEFT JOIN routes r ON r.instance = h.instance AND r.route_id = h.route_id
    AND r.sales_center_id = h.sales_center_id
LEFT JOIN app_users u ON u.instance = h.instance AND u.user_id = h.user_id
LEFT JOIN app_users s ON s.instance = h.instance AND s.position_id = u.parent_position_id
    AND s.sales_center_id = h.sales_center_id
LEFT JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
LEFT JOIN products p ON p.instance = l.instance AND p.product_id = l.product_id
    AND p.active AND p.product_level = 5
LEFT JOIN list_values e ON e.instance = l.instance AND e.lov_id = l.uom_id
    AND e.lov_type = 'PRODUCT_UOM'
WHERE h.doc_type = 'LOAD' AND h.status = 'I'
    AND (starts_with(c.center_code, '02') OR starts_with(c.center_code, '012'))
    AND h.submitted_date::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-07-17'
