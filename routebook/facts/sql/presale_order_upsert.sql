WITH runs(today) AS (VALUES (DATE '2024-07-16'), (DATE '2024-07-17'), (DATE '2024-07-18'))
SELECT h.instance, h.reference_no, p.product_code, h.doc_date::DATE AS order_date, c.center_code,
    r.route_code, s.retailer_code, e.lov_code AS uom, trunc(l.qty)::BIGINT AS qty,
    trunc(l.extra_qty)::BIGINT AS extra_qty, h.delivery_date::DATE AS delivery_date,
    l.unit_price, l.line_value
FROM doc_headers h
JOIN runs ON h.loaded_at < today + INTERVAL 7 HOUR
    AND (today = DATE '2024-07-16' OR h.doc_date >= today - 1 OR h.delivery_date >= today)
JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
JOIN app_users u ON u.instance = h.instance AND u.user_id = h.user_id
    AND u.active AND u.user_type_id = 911
JOIN products p ON p.instance = l.instance AND p.product_id = l.product_id
    AND p.active AND p.product_level = 5
LEFT JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
    AND c.active
LEFT JOIN routes r ON r.instance = h.instance AND r.route_id = h.route_id AND r.active
LEFT JOIN retailers s ON s.instance = h.instance AND s.retailer_id = h.retailer_id AND s.active
LEFT JOIN list_values e ON e.instance = l.instance AND e.lov_id = l.uom_id
    AND e.lov_type = 'PRODUCT_UOM' AND e.active
WHERE h.doc_type = 'ORDER' AND h.delivery_date IS NOT NULL AND h.reference_no IS NOT NULL
    AND p.product_code IS NOT NULL AND h.doc_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY h.instance, h.reference_no, p.product_code, order_date
    ORDER BY today DESC, h.loaded_at DESC, l.line_id DESC
) = 1
