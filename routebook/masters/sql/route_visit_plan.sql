WITH plans AS (
    SELECT *, coalesce(visit_plan, '') AS plan
    FROM mappings WHERE map_type = 'ROUTE_RETAILER' AND active
)
SELECT m.instance, m.mapping_id, u.user_id, c.center_code, r.route_code, s.retailer_code,
    s.retailer_name, m.sequence_no,
    contains(plan, 'MON')::INT AS monday, contains(plan, 'TUE')::INT AS tuesday,
    contains(plan, 'WED')::INT AS wednesday, contains(plan, 'THU')::INT AS thursday,
    contains(plan, 'FRI')::INT AS friday, contains(plan, 'SAT')::INT AS saturday,
    contains(plan, 'SUN')::INT AS sunday,
    contains(plan, 'wk1')::INT AS wk1, contains(plan, 'wk2')::INT AS wk2,
    contains(plan, 'wk3')::INT AS wk3, contains(plan, 'wk4')::INT AS wk4
FROM plans m
JOIN sales_centers c ON c.instance = m.instance AND c.sales_center_id = m.sales_center_id
JOIN routes r ON r.instance = m.instance AND r.route_id = m.route_id
JOIN retailers s ON s.instance = m.instance AND s.retailer_id = m.retailer_id
JOIN app_users u ON u.instance = m.instance AND u.route_id = m.route_id
WHERE c.active AND r.active AND s.active AND u.active
