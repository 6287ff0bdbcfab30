WITH days(store_day) AS (
    VALUES (TIMESTAMP '2024-07-15'), (TIMESTAMP '2024-07-16'), (TIMESTAMP '2024-07-17')
)
SELECT store_day, h.instance, c.legal_entity_code, c.center_code,
    coalesce(u.employee_code, u.user_code) AS person_code, h.doc_date, h.reference_no,
    t.lov_code AS type_code, h.amount, h.paid_amount, cr.user_code AS creator_code, h.status
FROM doc_headers h
JOIN days ON h.loaded_at < store_day + INTERVAL 31 HOUR
    AND h.doc_date >= store_day + INTERVAL 1 DAY - INTERVAL 6 MONTH
JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
LEFT JOIN app_users u ON u.instance = h.instance AND u.user_id = h.user_id
LEFT JOIN app_users cr ON cr.instance = h.instance AND cr.user_id = h.created_by
LEFT JOIN list_values t ON t.instance = h.instance AND t.lov_id = h.type_id
    AND t.lov_type = 'VOUCHER_TYPE'
WHERE h.doc_type = 'VOUCHER' AND h.active AND h.status = 'I'
    AND (length(h.reference_no) > 50 OR length(cr.user_code) > 15 OR length(t.lov_code) > 15)
        IS NOT TRUE
