SELECT u.instance, c.center_code, u.employee_code, u.first_name, u.last_name,
    st.lov_code AS seller_type, sr.lov_code AS user_type, j.lov_code AS job_code, r.route_code
FROM app_users u
JOIN sales_centers c ON c.instance = u.instance AND c.sales_center_id = u.sales_center_id
LEFT JOIN routes r ON r.instance = u.instance AND r.route_id = u.route_id AND r.active
LEFT JOIN list_values st ON st.instance = u.instance AND st.lov_id = u.user_type_id
    AND st.lov_type = 'SELLER_TYPE' AND st.active
LEFT JOIN list_values sr ON sr.instance = u.instance AND sr.lov_code = 'SR'
    AND sr.lov_type = 'TRANSACTION_TYPE' AND sr.active
LEFT JOIN list_values j ON j.instance = u.instance AND j.lov_id::VARCHAR = u.job_position
    AND j.lov_type = 'JOB_POSITION' AND j.active
WHERE u.active AND c.active AND u.employee_code IS NOT NULL
