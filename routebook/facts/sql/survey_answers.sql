SELECT h.instance, h.doc_date::DATE AS business_date, c.center_code, c.center_name, u.user_code,
    s.retailer_code, s.retailer_name, q.lov_name AS question, l.note AS answer
FROM doc_headers h
LEFT JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
LEFT JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
LEFT JOIN app_users u ON u.instance = h.instance AND u.user_id = h.user_id
    AND u.sales_center_id = h.sales_center_id
LEFT JOIN retailers s ON s.instance = h.instance AND s.retailer_id = h.retailer_id AND s.active
LEFT JOIN list_values q ON q.instance = l.instance AND q.lov_id = l.lov_id
    AND q.lov_type = 'QUESTION'
WHERE h.doc_type = 'SURVEY' AND h.doc_date IS NOT NULL
