WITH edits AS (
    SELECT 'M12_RoutePlan' AS module, m.mapping_id::VARCHAR AS code, r.route_code AS description,
        m.modified_date AS changed_at, m.mapping_id AS source_id, m.*
    FROM mappings m
    JOIN sales_centers c ON c.instance = m.instance AND c.sales_center_id = m.sales_center_id
    JOIN routes r ON r.instance = m.instance AND r.route_id = m.route_id
    JOIN retailers s ON s.instance = m.instance AND s.retailer_id = m.retailer_id
    WHERE m.map_type = 'ROUTE_RETAILER' AND m.active AND c.active AND r.active AND s.active
        AND EXISTS (
            SELECT 1 FROM app_users u
            WHERE u.instance = m.instance AND u.route_id = m.route_id AND u.active
        )
    UNION ALL
    SELECT 'M09_ProductDistribution', c.center_code, p.product_code, p.created_date,
        m.mapping_id, m.*
    FROM mappings m
    JOIN sales_centers c ON c.instance = m.instance AND c.sales_center_id = m.sales_center_id
    JOIN products p ON p.instance = m.instance AND p.product_id = m.product_id
    WHERE m.map_type = 'CENTER_PRODUCT' AND c.active
),
-- The first run takes everything up to its end; the second starts at that very instant.
runs(since, until) AS (
    VALUES (TIMESTAMP '-infinity', TIMESTAMP '2024-07-17'),
        (TIMESTAMP '2024-07-17', TIMESTAMP '2024-07-18')
)
SELECT e.instance, e.module, e.code, e.modified_date, e.description, c.user_code AS creator_code,
    u.user_code AS editor_code, (min(until) OVER edit)::DATE AS ingested_on
FROM edits e
JOIN runs ON e.changed_at BETWEEN since AND until
LEFT JOIN app_users c ON c.instance = e.instance AND c.user_id = e.created_by
LEFT JOIN app_users u ON u.instance = e.instance
    AND u.user_id = try_cast(regexp_extract(e.modified_by, '^ *([0-9]+) *$', 1) AS BIGINT)
WHERE e.code IS NOT NULL AND e.modified_date IS NOT NULL
WINDOW edit AS (PARTITION BY e.instance, e.module, e.code, e.modified_date)
QUALIFY row_number() OVER (edit ORDER BY until DESC, e.source_id) = 1
