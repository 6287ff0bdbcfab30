SELECT r.instance, c.center_code, e.lov_name AS route_type, m.period_days AS lead_time,
    max(e.modified_date) AS last_modified
FROM routes r
JOIN sales_centers c ON c.instance = r.instance AND c.sales_center_id = r.sales_center_id
JOIN list_values e ON e.instance = r.instance AND e.lov_id = r.route_type_id
    AND e.lov_type = 'ROUTE_TYPE'
LEFT JOIN mappings m ON m.instance = r.instance AND m.sales_center_id = r.sales_center_id
    AND m.lov_id = e.lov_id AND m.map_type = 'LEAD_TIME'
WHERE r.active AND c.active AND e.active AND c.center_code IS NOT NULL
GROUP BY ALL
