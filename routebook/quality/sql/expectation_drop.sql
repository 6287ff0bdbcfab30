SELECT instance, mapping_id, failed_rules = '' AS kept, failed_rules
FROM (
    SELECT m.instance, m.mapping_id, concat_ws(',',
        CASE WHEN m.active IS NOT TRUE THEN 'active_records_only' END,
        CASE WHEN regexp_matches(m.visit_plan, 'MON|TUE|WED|THU|FRI|SAT|SUN') IS NOT TRUE
            THEN 'has_visit_schedule' END,
        CASE WHEN r.retailer_code IS NULL THEN 'valid_retailer_code' END,
        CASE WHEN c.center_code IS NULL THEN 'valid_sales_center' END) AS failed_rules
    FROM mappings m
    LEFT JOIN retailers r ON r.instance = m.instance AND r.retailer_id = m.retailer_id
    LEFT JOIN sales_centers c ON c.instance = m.instance AND c.sales_center_id = m.sales_center_id
    WHERE m.map_type = 'ROUTE_RETAILER'
)
