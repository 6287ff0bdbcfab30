SELECT DISTINCT d.instance, d.position_name AS division_position,
    u.position_name AS center_position, c.center_code, c.center_name, c.legal_entity_code,
    l.lov_code AS location_code
FROM app_users d
JOIN app_users u ON u.instance = d.instance AND u.parent_position_id = d.position_id
JOIN sales_centers c ON c.instance = u.instance AND c.sales_center_id = u.sales_center_id
LEFT JOIN list_values l ON l.instance = c.instance AND l.lov_id = c.district_id
    AND l.lov_type = 'LOCATION'
WHERE d.position_level = 5 AND c.active
