WITH holders AS (
    SELECT 'routes' AS source_table, instance, sales_center_id FROM routes
    UNION ALL BY NAME
    SELECT 'app_users' AS source_table, instance, sales_center_id, route_id FROM app_users
    UNION ALL BY NAME
    SELECT 'product_terms' AS source_table, instance, product_id FROM product_terms
    UNION ALL BY NAME
    SELECT 'mappings' AS source_table, * FROM mappings
    UNION ALL BY NAME
    SELECT 'doc_headers' AS source_table, * FROM doc_headers
    UNION ALL BY NAME
    SELECT 'doc_lines' AS source_table, instance, product_id, lov_id FROM doc_lines
    UNION ALL BY NAME
    SELECT 'activity_log' AS source_table, instance, user_id FROM activity_log
), checked(source_table, id_columns) AS (
    VALUES ('routes', ['sales_center_id']), ('app_users', ['sales_center_id', 'route_id']),
        ('product_terms', ['product_id']), ('activity_log', ['user_id']),
        ('mappings', ['sales_center_id', 'route_id', 'retailer_id', 'product_id', 'lov_id']),
        ('doc_headers', ['sales_center_id', 'route_id', 'user_id', 'retailer_id']),
        ('doc_lines', ['product_id', 'lov_id'])
), links AS (
    SELECT instance, source_table, id_column,
        CASE id_column WHEN 'sales_center_id' THEN sales_center_id WHEN 'route_id' THEN route_id
            WHEN 'user_id' THEN user_id WHEN 'retailer_id' THEN retailer_id
            WHEN 'product_id' THEN product_id ELSE lov_id END AS id
    FROM holders
    JOIN (SELECT source_table, unnest(id_columns) AS id_column FROM checked) USING (source_table)
), masters(id_column, instance, id, active) AS (
    SELECT 'sales_center_id', instance, sales_center_id, active FROM sales_centers
    UNION ALL SELECT 'route_id', instance, route_id, active FROM routes
    UNION ALL SELECT 'user_id', instance, user_id, active FROM app_users
    UNION ALL SELECT 'retailer_id', instance, retailer_id, active FROM retailers
    UNION ALL SELECT 'product_id', instance, product_id, active FROM products
    UNION ALL SELECT 'lov_id', instance, lov_id, active FROM list_values
)
SELECT l.instance, l.source_table, l.id_column, count(*) AS row_count,
    count(*) - count(l.id) AS without_id, count(l.id) - count(m.id) AS dangling,
    count(m.id) FILTER (m.active IS NOT TRUE) AS inactive
FROM links l
LEFT JOIN masters m ON m.instance = l.instance AND m.id_column = l.id_column AND m.id = l.id
GROUP BY ALL
