SELECT h.instance, c.legal_entity_code, c.center_code, c.center_name, u.user_code, h.doc_date,
    h.reference_no, t.lov_code AS expense_type, s.lov_name AS expense_sub_type, h.amount,
    l.line_value, cr.user_code AS creator_code, l.note
FROM doc_headers h
JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
LEFT JOIN app_users u ON u.instance = h.instance AND u.user_id = h.user_id
LEFT JOIN app_users cr ON cr.instance = h.instance AND cr.user_id = h.created_by
LEFT JOIN list_values t ON t.instance = l.instance AND t.lov_id = l.lov_id
    AND t.lov_type = 'EXPENSE_TYPE'
LEFT JOIN list_values s ON s.instance = l.instance AND s.lov_id = l.reason_id
    AND s.lov_type = 'EXPENSE_SUB_TYPE'
WHERE h.doc_type = 'EXPENSE' AND h.active AND l.line_status = 'I'
    AND h.doc_date >= TIMESTAMP '2024-01-18'
