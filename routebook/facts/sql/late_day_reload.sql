SELECT DISTINCT h.instance, h.doc_date::DATE AS business_date, c.center_code, r.route_code,
    u.employee_code AS seller_code, s.retailer_code, h.parent_id AS trip_id, h.start_time,
    h.end_time, h.latitude, h.longitude
FROM doc_headers h
JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
JOIN routes r ON r.instance = h.instance AND r.route_id = h.route_id
JOIN retailers s ON s.instance = h.instance AND s.retailer_id = h.retailer_id
JOIN app_users u ON u.instance = h.instance AND u.route_id = h.route_id
WHERE h.doc_type = 'VISIT' AND h.doc_date < TIMESTAMP '2024-07-18'
    AND h.loaded_at < TIMESTAMP '2024-07-18 07:00:00'
