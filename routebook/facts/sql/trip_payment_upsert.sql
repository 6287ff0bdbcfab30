WITH runs(today) AS (VALUES (DATE '2024-06-20'), (DATE '2024-07-04'), (DATE '2024-07-18')),
seen AS (SELECT * FROM doc_headers JOIN runs ON loaded_at < today + INTERVAL 7 HOUR)
SELECT t.instance, c.center_code, r.route_code, t.created_date, e.lov_name AS payment_type,
    strftime(t.created_date, '%H:%M:%S') AS created_clock, t.status, k.doc_date AS settled_at,
    k.amount AS cash_received, l.line_value, l.paid_value,
    (l.paid_value - l.line_value)::DECIMAL(19, 4) AS variance
FROM seen t
JOIN sales_centers c ON c.instance = t.instance AND c.sales_center_id = t.sales_center_id
    AND c.active = t.active
JOIN routes r ON r.instance = t.instance AND r.route_id = t.route_id AND r.active = t.active
JOIN seen s ON s.today = t.today AND s.instance = t.instance AND s.parent_id = t.header_id
    AND s.active = t.active AND s.doc_type = 'STOCK_SETTLEMENT'
JOIN seen k ON k.today = t.today AND k.instance = t.instance AND k.parent_id = s.header_id
    AND k.active = s.active AND k.doc_type = 'CASH_SETTLEMENT'
JOIN doc_lines l ON l.instance = k.instance AND l.header_id = k.header_id AND l.active = k.active
JOIN list_values e ON e.instance = l.instance AND e.lov_id = l.lov_id
WHERE t.doc_type = 'TRIP' AND t.created_date >= t.today - 30
    AND c.center_code IS NOT NULL AND r.route_code IS NOT NULL
    AND e.lov_name IN ('Efectivo', 'Cheques', 'Transferencias Electrónicas', 'Crédito AR',
        'Crédito Tienda', 'Compra de Producto')
QUALIFY row_number() OVER (
    PARTITION BY t.instance, c.center_code, r.route_code, t.created_date, e.lov_name
    ORDER BY t.today DESC, l.line_id DESC
) = 1
