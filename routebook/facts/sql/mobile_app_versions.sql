SELECT DISTINCT a.instance, a.user_id, a.log_date::DATE AS business_date, a.version_code,
    u.user_code, u.first_name, u.active
FROM activity_log a
JOIN app_users u ON u.instance = a.instance AND u.user_id = a.user_id
WHERE a.log_type = 'SYNC' AND a.request_type = 'UserMaster' AND a.log_date IS NOT NULL
