SELECT DISTINCT h.instance, l.line_id, h.header_id, h.created_date::DATE AS business_date,
    c.center_code, h.reference_no,
    CASE WHEN h.source_id < 0 THEN 'Salable Location' WHEN h.source_id > 0 THEN s.lov_name
        END AS source_name,
    CASE WHEN h.dest_id > 0 THEN d.lov_name END AS dest_name,
    h.remarks, p.product_code, l.qty, l.received_qty, l.unit_price, l.line_value
FROM doc_headers h
JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id AND l.active = h.active
JOIN products p ON p.instance = l.instance AND p.product_id = l.product_id AND p.active = l.active
LEFT JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
    AND c.active = h.active
LEFT JOIN list_values s ON s.instance = h.instance AND s.lov_id = h.source_id
    AND s.lov_type = 'STOCK_LOCATION' AND s.active = h.active
LEFT JOIN list_values d ON d.instance = h.instance AND d.lov_id = h.dest_id
    AND d.lov_type = 'STOCK_LOCATION' AND d.active = h.active
WHERE h.doc_type = 'TRANSFER' AND h.status = 'S' AND h.created_date IS NOT NULL
