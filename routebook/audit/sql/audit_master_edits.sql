WITH edits AS (
    SELECT 'M10_RetailerMaster' AS module, retailer_id AS source_id, retailer_code AS code,
        retailer_name AS description, instance, created_by, modified_by, modified_date
    FROM retailers WHERE active
    UNION ALL
    SELECT 'M07_RouteMaster', r.route_id, c.center_code, r.route_code,
        r.instance, r.created_by, r.modified_by, r.modified_date
    FROM routes r JOIN sales_centers c USING (instance, sales_center_id)
    WHERE r.active AND c.active AND EXISTS (
        SELECT 1 FROM app_users u
        WHERE u.instance = r.instance AND u.route_id = r.route_id AND u.active
    )
    UNION ALL
    SELECT 'M08_SellerMaster', u.user_id, c.center_code, u.employee_code,
        u.instance, u.created_by, u.modified_by, u.modified_date
    FROM app_users u JOIN sales_centers c USING (instance, sales_center_id)
    WHERE u.active AND c.active AND u.employee_code IS NOT NULL
    UNION ALL
    SELECT 'C20_ProductSequence', product_id, product_code, sequence_no::VARCHAR,
        instance, created_by, modified_by, modified_date
    FROM products WHERE active AND product_level = 5
    UNION ALL
    SELECT 'ProductSetSalableFlag', product_id, product_code,
        if(sale_attribute = 1, 'No Salable', 'No Returnable'),
        instance, created_by, modified_by, modified_date
    FROM products WHERE active AND product_level = 5 AND sale_attribute IS NOT NULL
),
-- The first run takes everything up to its end; the second starts at that very instant.
runs(since, until) AS (
    VALUES (TIMESTAMP '-infinity', TIMESTAMP '2024-07-17'),
        (TIMESTAMP '2024-07-17', TIMESTAMP '2024-07-18')
)
SELECT e.instance, e.module, e.code, e.modified_date, e.description, c.user_code AS creator_code,
    u.user_code AS editor_code, (min(until) OVER edit)::DATE AS ingested_on
FROM edits e
JOIN runs ON e.modified_date BETWEEN since AND until
LEFT JOIN app_users c ON c.instance = e.instance AND c.user_id = e.created_by
LEFT JOIN app_users u ON u.instance = e.instance
    AND u.user_id = try_cast(regexp_extract(e.modified_by, '^ *([0-9]+) *$', 1) AS BIGINT)
WHERE e.code IS NOT NULL AND e.modified_date IS NOT NULL
WINDOW edit AS (PARTITION BY e.instance, e.module, e.code, e.modified_date)
QUALIFY row_number() OVER (edit ORDER BY until DESC, e.source_id) = 1
