WITH stops AS (
    SELECT m.instance, c.center_code, m.retailer_id, u.user_type_id, r.route_code, r.route_name
    FROM mappings m
    JOIN sales_centers c ON c.instance = m.instance AND c.sales_center_id = m.sales_center_id
    JOIN app_users u ON u.instance = m.instance AND u.route_id = m.route_id AND u.active
    LEFT JOIN routes r ON r.instance = m.instance AND r.route_id = m.route_id AND r.active
    WHERE m.map_type = 'ROUTE_RETAILER' AND m.active AND c.legal_entity = 1
)
SELECT DISTINCT p.instance, p.center_code, p.route_code AS presale_route_code,
    p.route_name AS presale_route_name, d.route_code AS delivery_route_code,
    d.route_name AS delivery_route_name
FROM stops p JOIN stops d USING (instance, center_code, retailer_id)
WHERE p.user_type_id = 911 AND d.user_type_id = 909 AND d.route_code IS NOT NULL
