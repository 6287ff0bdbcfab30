WITH seen AS (SELECT * FROM doc_headers WHERE loaded_at < TIMESTAMP '2024-07-18 07:00:00')
SELECT t.instance, t.reference_no AS trip_no, c.center_code, c.center_name, r.route_code,
    r.route_name, t.created_date, t.status, s.amount AS stock_variance, k.doc_date AS settled_at,
    k.amount AS cash_received
FROM seen t
JOIN sales_centers c ON c.instance = t.instance AND c.sales_center_id = t.sales_center_id
    AND c.active = t.active
LEFT JOIN routes r ON r.instance = t.instance AND r.route_id = t.route_id AND r.active = t.active
LEFT JOIN seen s ON s.instance = t.instance AND s.parent_id = t.header_id
    AND s.active = t.active AND s.doc_type = 'STOCK_SETTLEMENT'
LEFT JOIN seen k ON k.instance = t.instance AND k.parent_id = s.header_id
    AND k.active = s.active AND k.doc_type = 'CASH_SETTLEMENT'
WHERE t.doc_type = 'TRIP' AND t.created_date >= TIMESTAMP '2024-06-18'
    AND t.reference_no IS NOT NULL AND c.center_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY t.instance, t.reference_no, c.center_code
    ORDER BY t.header_id DESC, s.header_id DESC NULLS LAST, k.header_id DESC NULLS LAST
) = 1
