SELECT DISTINCT h.instance, h.created_date::DATE AS business_date, h.doc_date, h.reference_no,
    c.center_code, p.product_code, l.qty AS fresh_qty, l.extra_qty AS free_qty, h.active,
    h.created_by, h.created_date, '' AS modified_by
FROM doc_headers h
LEFT JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
    AND l.active = h.active
LEFT JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
    AND c.active = h.active
LEFT JOIN products p ON p.instance = l.instance AND p.product_id = l.product_id
    AND p.active = l.active
WHERE h.doc_type = 'INVOICE' AND h.created_date IS NOT NULL
