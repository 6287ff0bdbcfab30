WITH stores AS (
    SELECT s.* FROM retailers s
    JOIN list_values f ON f.instance = s.instance AND f.lov_id = s.format_channel_id
    WHERE s.active AND f.active
)
SELECT h.instance, h.doc_date::DATE AS business_date, c.center_code, r.route_code,
    h.delivery_date::DATE AS delivery_date, h.reference_no, s.retailer_code, s.retailer_name,
    p.product_code, p.short_description || ' ' || p.bar_code AS product_label, l.line_value,
    CASE WHEN upper(e.lov_name) = 'TRAY' THEN l.qty ELSE 0 END AS tray,
    CASE WHEN upper(e.lov_name) = 'BAG' THEN l.qty ELSE 0 END AS bag,
    CASE WHEN upper(e.lov_name) = 'PIECE' THEN l.qty ELSE 0 END AS piece
FROM doc_headers h
JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
JOIN routes r ON r.instance = h.instance AND r.route_id = h.route_id
    AND r.sales_center_id = h.sales_center_id
LEFT JOIN stores s ON s.instance = h.instance AND s.retailer_id = h.retailer_id
LEFT JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
LEFT JOIN products p ON p.instance = l.instance AND p.product_id = l.product_id
    AND p.active = l.active
LEFT JOIN list_values e ON e.instance = l.instance AND e.lov_id = l.uom_id AND e.active = l.active
WHERE h.doc_type = 'ORDER' AND h.active AND c.active AND r.active AND r.cost_center = '561'
    AND h.doc_date IS NOT NULL
