SELECT DISTINCT r.instance, r.route_id, c.center_code, c.center_name, r.route_code, r.route_name,
    r.cost_center, st.lov_code AS selling_type, s.position_name AS supervisor_position,
    rt.lov_name AS route_type
FROM routes r
JOIN sales_centers c ON c.instance = r.instance AND c.sales_center_id = r.sales_center_id
JOIN app_users u ON u.instance = r.instance AND u.route_id = r.route_id
LEFT JOIN app_users s ON s.instance = u.instance AND s.position_id = u.parent_position_id
LEFT JOIN list_values st ON st.instance = u.instance AND st.lov_id = u.user_type_id
    AND st.lov_type = 'SELLER_TYPE'
LEFT JOIN list_values rt ON rt.instance = r.instance AND rt.lov_id = r.route_type_id
    AND rt.lov_type = 'ROUTE_TYPE'
WHERE r.active AND c.active AND u.active AND c.center_code IS NOT NULL
