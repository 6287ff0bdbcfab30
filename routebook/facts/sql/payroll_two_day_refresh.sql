SELECT h.instance, h.doc_date::DATE AS business_date, c.center_code, c.legal_entity_code,
    r.route_code, u.employee_code AS seller_code, b.employee_code AS backup_code,
    if(u.employee_code = b.employee_code, 'NORMAL', 'SUPLENCIA') AS status,
    e.lov_name AS job_position, h.amount
FROM doc_headers h
LEFT JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
LEFT JOIN routes r ON r.instance = h.instance AND r.route_id = h.route_id
LEFT JOIN app_users u ON u.instance = h.instance AND u.user_id = h.user_id
LEFT JOIN app_users b ON b.instance = h.instance AND b.user_id = h.backup_user_id
LEFT JOIN list_values e ON e.instance = h.instance AND e.lov_id = h.type_id
    AND e.lov_type = 'JOB_POSITION' AND e.active
-- Each day holds what had arrived by the last run that loaded it.
WHERE h.doc_type = 'PAYROLL' AND h.loaded_at < CASE
    WHEN h.doc_date < TIMESTAMP '2024-07-15' THEN TIMESTAMP '2024-07-16 07:00:00'
    WHEN h.doc_date < TIMESTAMP '2024-07-16' THEN TIMESTAMP '2024-07-17 07:00:00'
    WHEN h.doc_date < TIMESTAMP '2024-07-18' THEN TIMESTAMP '2024-07-18 07:00:00' END
