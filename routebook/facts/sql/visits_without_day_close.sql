SELECT DISTINCT h.instance, c.center_code, c.center_name, r.route_code, r.route_name,
    h.doc_date::DATE AS visit_date, 'Sincronización sin cierre de día' AS status
FROM doc_headers h
JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
JOIN routes r ON r.instance = h.instance AND r.route_id = h.route_id
    AND r.sales_center_id = h.sales_center_id AND r.active
WHERE h.doc_type = 'VISIT' AND h.doc_date >= TIMESTAMP '2024-06-18' AND NOT EXISTS (
    SELECT 1 FROM doc_headers t
    WHERE t.doc_type = 'TRIP' AND t.instance = h.instance AND t.route_id = h.route_id
        AND t.sales_center_id = h.sales_center_id AND t.end_time::DATE = h.end_time::DATE
)
