SELECT u.instance, u.user_id, c.center_code, u.user_code,
    u.first_name || ' ' || u.last_name AS supervisor_name, u.created_date, u.modified_date
FROM app_users u
LEFT JOIN sales_centers c ON c.instance = u.instance AND c.sales_center_id = u.sales_center_id
WHERE u.active AND u.position_level = 7
