SELECT t.instance, c.center_code, r.route_code, t.doc_date, p.product_code, p.full_description,
    t.doc_date::DATE AS business_date,
    coalesce(sum(l.qty) FILTER (l.reason_id = 0), 0)::DECIMAL(28, 4) AS fresh_qty,
    coalesce(sum(l.qty) FILTER (l.reason_id = 1035), 0)::DECIMAL(28, 4) AS cold_qty,
    coalesce(sum(l.qty) FILTER (l.reason_id = 1003), 0)::DECIMAL(28, 4) AS damage_qty,
    coalesce(sum(l.qty) FILTER (l.reason_id = 1002), 0)::DECIMAL(28, 4) AS unsalable_qty
FROM doc_headers t
LEFT JOIN doc_headers h ON h.instance = t.instance AND h.parent_id = t.header_id
    AND h.doc_type = 'UNLOAD'
LEFT JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
LEFT JOIN sales_centers c ON c.instance = t.instance AND c.sales_center_id = t.sales_center_id
LEFT JOIN routes r ON r.instance = t.instance AND r.route_id = t.route_id
LEFT JOIN products p ON p.instance = l.instance AND p.product_id = l.product_id
WHERE t.doc_type = 'TRIP' AND t.doc_date IS NOT NULL
GROUP BY ALL
