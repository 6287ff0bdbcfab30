SELECT h.instance, h.doc_date::DATE AS business_date, h.doc_date, c.center_code, h.reference_no,
    h.amount, p.product_code, p.full_description, l.uom_id, l.qty, l.unit_price, l.line_value,
    l.note AS return_reason
FROM doc_headers h
LEFT JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
LEFT JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
LEFT JOIN products p ON p.instance = l.instance AND p.product_id = l.product_id
    AND p.active AND p.product_level = 5
WHERE h.doc_type = 'RETURN' AND h.active AND h.doc_date IS NOT NULL
