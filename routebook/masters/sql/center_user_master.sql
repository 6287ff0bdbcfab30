SELECT DISTINCT u.instance, c.center_code, u.user_code, u.first_name, u.middle_name, u.last_name,
    r.lov_code AS role_code, j.lov_code AS job_code
FROM app_users u
JOIN list_values j ON j.instance = u.instance AND j.lov_id::VARCHAR = u.job_position
    AND j.lov_type = 'JOB_POSITION' AND j.active
LEFT JOIN list_values r ON r.instance = u.instance AND r.lov_id = u.role_id AND r.lov_type = 'ROLE'
LEFT JOIN sales_centers c ON c.instance = u.instance AND c.sales_center_id = u.sales_center_id
WHERE u.active AND u.user_code IS NOT NULL
