SELECT h.instance, c.legal_entity_code, c.center_code, c.center_name,
    coalesce(u.employee_code, u.user_code) AS person_code,
    u.first_name || ' ' || u.last_name AS person_name, h.doc_date, h.reference_no,
    t.lov_code AS type_code, t.lov_name AS type_name, k.lov_code AS concept_code,
    k.lov_name AS concept_name, h.amount, h.paid_amount, h.modified_date AS paid_date,
    cr.user_code AS creator_code, h.status
FROM doc_headers h
JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
LEFT JOIN app_users u ON u.instance = h.instance AND u.user_id = h.user_id
LEFT JOIN app_users cr ON cr.instance = h.instance AND cr.user_id = h.created_by
LEFT JOIN list_values t ON t.instance = h.instance AND t.lov_id = h.type_id
    AND t.lov_type = 'VOUCHER_TYPE'
LEFT JOIN list_values k ON k.instance = h.instance AND k.lov_id = h.concept_id
    AND k.lov_type = 'VOUCHER_CONCEPT'
WHERE h.doc_type = 'VOUCHER' AND h.active AND h.status = 'I'
    AND h.doc_date >= TIMESTAMP '2024-01-18'
