SELECT DISTINCT u.instance, u.user_code, u.first_name, r.lov_code AS role_code, u.created_date,
    u.modified_date AS deactivated_date, u.active
FROM app_users u
JOIN list_values r ON r.instance = u.instance AND r.lov_id = u.role_id AND r.lov_type = 'ROLE'
