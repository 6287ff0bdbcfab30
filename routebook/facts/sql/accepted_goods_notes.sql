SELECT DISTINCT h.instance, h.acceptance_date::DATE AS business_date, h.acceptance_date,
    h.doc_date::DATE AS note_date, c.center_code, h.reference_no, u.user_code AS creator_code,
    CASE WHEN h.created_by = 1 THEN 'Admin' ELSE u.first_name END AS creator_name,
    CASE WHEN h.active THEN 'Active' END AS note_state,
    CASE WHEN h.status = 'S' THEN 'ACCEPTED' END AS acceptance,
    p.product_code, l.qty, l.received_qty, l.damaged_qty, l.missing_qty, l.excess_qty
FROM doc_headers h
LEFT JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
    AND l.active = h.active
LEFT JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
    AND c.active = h.active
LEFT JOIN products p ON p.instance = h.instance AND p.product_id = l.product_id
    AND p.active = h.active
LEFT JOIN app_users u ON u.instance = h.instance AND u.user_id = h.created_by
    AND u.active = h.active
WHERE h.doc_type = 'RECEIPT' AND h.acceptance_date IS NOT NULL
