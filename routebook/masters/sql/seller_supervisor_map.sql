SELECT DISTINCT s.instance, c.center_code, s.user_code AS supervisor_code,
    s.first_name || ' ' || s.middle_name || ' ' || s.last_name AS supervisor_name,
    u.employee_code AS seller_code,
    u.first_name || ' ' || u.middle_name || ' ' || u.last_name AS seller_name,
    u.position_name, r.route_code, r.route_name, r.cost_center,
    CASE WHEN u.position_level = 8 THEN u.user_type_id END AS user_type_id
FROM app_users s
JOIN sales_centers c ON c.instance = s.instance AND c.sales_center_id = s.sales_center_id
JOIN app_users u ON u.instance = s.instance AND u.parent_position_id = s.position_id
JOIN routes r ON r.instance = u.instance AND r.route_id = u.route_id
    AND r.sales_center_id = u.sales_center_id
JOIN list_values e ON e.instance = r.instance AND e.lov_id = r.route_type_id
    AND e.lov_type = 'ROUTE_TYPE'
WHERE s.active AND s.position_level = 7 AND u.active AND u.employee_code IS NOT NULL
