WITH keyed (instance, active, check_name, shared_key, id) AS (
    SELECT instance, active, 'center_code', center_code, sales_center_id FROM sales_centers
    UNION ALL
    SELECT instance, active, 'route_code', sales_center_id || '/' || route_code, route_id
    FROM routes
    UNION ALL SELECT instance, active, 'user_code', user_code, user_id FROM app_users
    UNION ALL SELECT instance, active, 'employee_code', employee_code, user_id FROM app_users
    UNION ALL SELECT instance, active, 'retailer_code', retailer_code, retailer_id FROM retailers
    UNION ALL SELECT instance, active, 'product_code', product_code, product_id FROM products
    UNION ALL
    SELECT instance, active, 'list_code', lov_type || '/' || lov_code, lov_id FROM list_values
    UNION ALL
    SELECT instance, active, 'tray_size', product_id::VARCHAR, mapping_id
    FROM mappings WHERE map_type = 'PACK' AND lov_id = 861
    UNION ALL
    SELECT instance, active, 'open_base_price', product_id::VARCHAR, term_id
    FROM product_terms
    WHERE term_type = 'PRICE' AND group_id = 1 AND uom_id = 860 AND effective_to IS NULL
)
SELECT instance, check_name, shared_key, count(*) AS row_count, min(id) AS first_id,
    max(id) AS last_id
FROM keyed
WHERE active AND shared_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
