WITH days(store_day) AS (VALUES (DATE '2024-07-16'), (DATE '2024-07-17')),
kinds(doc_type, history) AS (
    VALUES ('VOUCHER', 'employee_voucher'), ('EXPENSE', 'expense'), ('TRAY_VOUCHER', 'tray_voucher')
), current AS (
    SELECT history, store_day, h.instance, c.center_code,
        if(doc_type = 'VOUCHER', coalesce(u.employee_code, u.user_code), u.user_code) AS user_code,
        h.doc_date, h.reference_no, coalesce(v.lov_code, e.lov_code) AS type_code, h.amount,
        cr.user_code AS creator_code, if(doc_type = 'EXPENSE', 'I', h.status) AS status
    FROM doc_headers h
    JOIN kinds USING (doc_type)
    JOIN days ON h.doc_date >= store_day + INTERVAL 1 DAY - INTERVAL 6 MONTH
    JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
    LEFT JOIN doc_lines l ON l.instance = h.instance
        AND l.header_id = if(doc_type = 'VOUCHER', NULL, h.header_id)
    LEFT JOIN app_users u ON u.instance = h.instance AND u.user_id = h.user_id
    LEFT JOIN app_users cr ON cr.instance = h.instance AND cr.user_id = h.created_by
    LEFT JOIN list_values v ON v.instance = h.instance AND v.lov_type = 'VOUCHER_TYPE'
        AND v.lov_id = if(doc_type = 'VOUCHER', h.type_id, NULL)
    LEFT JOIN list_values e ON e.instance = h.instance AND e.lov_type = 'EXPENSE_TYPE'
        AND e.lov_id = if(doc_type = 'EXPENSE', l.lov_id, NULL)
    WHERE h.active AND CASE doc_type WHEN 'VOUCHER' THEN h.status = 'I'
        WHEN 'EXPENSE' THEN l.line_status = 'I' ELSE l.line_id IS NOT NULL END
)
SELECT *, concat_ws(',',
    if(history <> 'employee_voucher' AND length(user_code) > 15, 'user_code', NULL),
    if(history <> 'expense' AND length(reference_no) > 50, 'reference_no', NULL),
    if(length(type_code) > 15, 'type_code', NULL),
    if(length(creator_code) > 15, 'creator_code', NULL),
    if(length(status) > 1, 'status', NULL)) AS too_long
FROM current
WHERE too_long <> ''
