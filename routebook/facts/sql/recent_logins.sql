SELECT DISTINCT a.instance, a.device_id, a.activity_code, a.log_date, u.user_code,
    u.user_code[8:11] AS route_part, c.center_code, c.center_name
FROM activity_log a
LEFT JOIN app_users u ON u.instance = a.instance AND u.user_id = a.user_id
LEFT JOIN sales_centers c ON c.instance = u.instance AND c.sales_center_id = u.sales_center_id
WHERE a.log_type = 'ACTIVITY' AND a.device_id IS NOT NULL AND a.log_date >= TIMESTAMP '2024-07-11'
