WITH assignments AS (
    SELECT m.instance, s.retailer_code, c.center_code, r.route_code, c.legal_entity, u.user_type_id
    FROM mappings m
    JOIN app_users u ON u.instance = m.instance AND u.route_id = m.route_id AND u.active
    LEFT JOIN sales_centers c ON c.instance = m.instance AND c.sales_center_id = m.sales_center_id
    LEFT JOIN routes r ON r.instance = m.instance AND r.route_id = m.route_id AND r.active
    LEFT JOIN retailers s ON s.instance = m.instance AND s.retailer_id = m.retailer_id
    WHERE m.map_type = 'ROUTE_RETAILER' AND m.active
)
SELECT p.instance, p.retailer_code, p.center_code, p.route_code, p.legal_entity,
    a.center_code AS first_center_code, a.route_code AS first_route_code,
    b.center_code AS second_center_code, b.route_code AS second_route_code
FROM assignments p
LEFT JOIN assignments a ON a.instance = p.instance AND a.retailer_code = p.retailer_code
    AND a.user_type_id = 909 AND a.legal_entity = 1
LEFT JOIN assignments b ON b.instance = p.instance AND b.retailer_code = p.retailer_code
    AND b.user_type_id = 909 AND b.legal_entity = 2
WHERE p.user_type_id = 911
