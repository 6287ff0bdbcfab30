SELECT h.instance, c.legal_entity_code, c.center_code, c.center_name, u.user_code, h.doc_date,
    h.reference_no, h.amount, cr.user_code AS creator_code, h.status
FROM doc_headers h
JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
LEFT JOIN app_users u ON u.instance = h.instance AND u.user_id = h.user_id
LEFT JOIN app_users cr ON cr.instance = h.instance AND cr.user_id = h.created_by
WHERE h.doc_type = 'TRAY_VOUCHER' AND h.active AND h.doc_date >= TIMESTAMP '2024-01-18'
