SELECT DISTINCT h.instance, h.doc_date::DATE AS business_date, c.center_code, u.user_code,
    h.parent_id AS trip_id, p.product_code, p.full_description, l.ordered_qty,
    l.qty AS delivered_qty, l.missing_qty, l.damaged_qty AS refused_qty, l.unit_price
FROM doc_headers h
JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
JOIN app_users u ON u.instance = h.instance AND u.user_id = h.user_id
JOIN products p ON p.instance = l.instance AND p.product_id = l.product_id
WHERE h.doc_type = 'DELIVERY' AND c.center_code LIKE '02%' AND h.doc_date IS NOT NULL
