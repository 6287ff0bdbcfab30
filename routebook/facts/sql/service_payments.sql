SELECT h.instance, h.doc_date::DATE AS business_date, c.center_code, r.route_code,
    s.retailer_code, h.reference_no, h.amount, h.tax, h.commission, h.remarks
FROM doc_headers h
LEFT JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
LEFT JOIN routes r ON r.instance = h.instance AND r.route_id = h.route_id AND r.active
LEFT JOIN retailers s ON s.instance = h.instance AND s.retailer_id = h.retailer_id AND s.active
WHERE h.doc_type = 'SERVICE_PAYMENT' AND h.doc_date IS NOT NULL
