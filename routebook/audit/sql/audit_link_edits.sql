WITH terms AS (
    SELECT t.*, k.lov_code AS kind, k.active AS kind_active
    FROM product_terms t LEFT JOIN list_values k ON k.instance = t.instance AND k.lov_id = t.kind_id
), applied AS (
    SELECT t.*, m.mapping_id, r.retailer_code, r.active AS retailer_active,
        f.lov_id AS format_id, f.lov_code AS format_code
    FROM terms t
    LEFT JOIN mappings m ON m.instance = t.instance AND m.group_id = t.group_id
        AND m.map_type = 'APPLY' AND m.active = t.active
    LEFT JOIN retailers r ON r.instance = m.instance AND r.retailer_id = m.retailer_id
    LEFT JOIN list_values f ON f.instance = m.instance AND f.lov_id = m.channel_id
        AND f.lov_type = 'FORMAT_CHANNEL_TYPE' AND f.active = m.active
), term_edits(module, description, instance, term_id) AS (
    SELECT 'C22_DiscountMappingRetailer', min(retailer_code) FILTER (retailer_active),
        instance, term_id
    FROM applied WHERE term_type = 'DISCOUNT' AND active GROUP BY ALL
    UNION ALL
    SELECT 'C25_SchemeManagementMappingRetailer', min(retailer_code), instance, term_id
    FROM applied WHERE term_type = 'SCHEME' AND active AND mapping_id IS NOT NULL
        AND effective_to >= TIMESTAMP '2024-07-18' GROUP BY ALL
    UNION ALL
    SELECT 'C26_SchemeManagementMappingFormatChannel', min(format_code), instance, term_id
    FROM applied WHERE term_type = 'SCHEME' AND format_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'M14_PriceMapping', group_name, instance, term_id
    FROM terms t WHERE term_type = 'PRICE' AND EXISTS (
        SELECT 1 FROM mappings m
        JOIN list_values f ON f.instance = m.instance AND f.lov_id = m.channel_id
        WHERE m.instance = t.instance AND m.group_id = t.group_id AND m.map_type = 'APPLY'
            AND m.active AND f.active AND f.lov_type = 'FORMAT_CHANNEL_TYPE'
    )
    UNION ALL
    SELECT 'C16_ProductGroup', group_name, instance, term_id
    FROM applied WHERE term_type = 'TAGGING' AND (group_code = format_code
        OR active AND kind_active AND kind = 'MENU_STK_O')
    UNION ALL
    SELECT 'C17_ProductGroup-InvSplit', group_name, instance, term_id
    FROM terms WHERE term_type = 'TAGGING' AND active AND kind_active AND kind = 'INVSPLIT'
    UNION ALL
    SELECT 'SegmentSKUTaggingDump', group_name, instance, term_id
    FROM terms WHERE term_type = 'TAGGING' AND active AND kind IN ('MUST_SELL', 'FOCUS')
), centers AS (
    SELECT instance, sales_center_id, center_code FROM sales_centers WHERE active
), route_types AS (
    SELECT * FROM list_values WHERE lov_type = 'ROUTE_TYPE' AND active
), edits AS (
    SELECT module, term_id AS source_id, group_code AS code, description,
        instance, created_by, modified_by, modified_date
    FROM term_edits JOIN product_terms USING (instance, term_id)
    UNION ALL
    SELECT 'C23_DiscountMappingFormat_Channel', m.mapping_id, t.group_code, min(f.lov_code),
        m.instance, m.created_by, m.modified_by, m.modified_date
    FROM terms t
    JOIN products p ON p.instance = t.instance AND p.product_id = t.product_id
    JOIN mappings m ON m.instance = t.instance AND m.group_id = t.group_id AND m.map_type = 'APPLY'
    JOIN retailers r ON r.instance = m.instance AND r.retailer_id = m.retailer_id
    JOIN list_values f ON f.instance = m.instance AND f.lov_parent_id = m.channel_id
    JOIN list_values l ON l.instance = m.instance AND l.lov_parent_id = m.location_id
    WHERE t.term_type = 'DISCOUNT' AND t.kind = 'BILL' AND p.product_level = 5
        AND year(t.effective_from) NOT BETWEEN 2016 AND 2021 AND t.active AND t.kind_active
        AND p.active AND m.active AND r.active AND f.active AND l.active
    GROUP BY ALL
    UNION ALL
    SELECT 'M03_SalesCenter', d.user_id, c.center_code, d.position_name,
        d.instance, d.created_by, d.modified_by, d.modified_date
    FROM app_users u JOIN centers c USING (instance, sales_center_id)
    JOIN app_users d ON d.instance = u.instance AND d.position_id = u.parent_position_id
    WHERE d.position_level = 5
    UNION ALL
    SELECT 'M04_DistributorUser', u.user_id, u.user_code, u.first_name,
        u.instance, u.created_by, u.modified_by, u.modified_date
    FROM app_users u
    JOIN list_values j ON j.instance = u.instance AND j.lov_id::VARCHAR = u.job_position
    WHERE u.active AND j.active AND j.lov_type = 'JOB_POSITION'
    UNION ALL
    SELECT 'M30_PlantMapping', c.sales_center_id, c.center_code, c.center_name,
        c.instance, c.created_by, c.modified_by, c.modified_date
    FROM mappings m JOIN sales_centers c USING (instance, sales_center_id)
    JOIN list_values p ON p.instance = m.instance AND p.lov_id = m.lov_id
    WHERE m.map_type = 'CENTER_PLANT' AND p.lov_type = 'PLANT'
        AND m.active AND c.active AND p.active
    UNION ALL
    SELECT 'M11_RetailerAttribute', m.mapping_id, r.retailer_code, r.retailer_name,
        m.instance, m.created_by, m.modified_by, m.modified_date
    FROM mappings m JOIN centers USING (instance, sales_center_id)
    JOIN retailers r USING (instance, retailer_id)
    WHERE m.map_type = 'CENTER_RETAILER' AND m.active AND r.active
    UNION ALL
    SELECT 'M06_RouteType', m.mapping_id, e.lov_code, p.product_code,
        m.instance, m.created_by, m.modified_by, m.modified_date
    FROM mappings m JOIN route_types e USING (instance, lov_id)
    LEFT JOIN products p USING (instance, product_id)
    WHERE m.map_type = 'ROUTE_TYPE_PRODUCT' AND m.active
    UNION ALL
    SELECT 'M28_RouteTypeLeadTime', r.route_id, c.center_code, e.lov_name,
        r.instance, r.created_by, r.modified_by, r.modified_date
    FROM routes r JOIN centers c USING (instance, sales_center_id)
    JOIN route_types e ON e.instance = r.instance AND e.lov_id = r.route_type_id
    WHERE r.active
    UNION ALL
    SELECT 'Assignment', m.mapping_id, m.mapping_id::VARCHAR,
        concat_ws(' ', m.map_type, g.group_code, c.center_code, r.retailer_code, f.lov_code,
            l.lov_code, e.lov_code),
        m.instance, m.created_by, m.modified_by, m.modified_date
    FROM mappings m
    LEFT JOIN term_groups g ON g.instance = m.instance AND g.group_id = m.group_id
    LEFT JOIN sales_centers c ON c.instance = m.instance AND c.sales_center_id = m.sales_center_id
    LEFT JOIN retailers r ON r.instance = m.instance AND r.retailer_id = m.retailer_id
    LEFT JOIN list_values f ON f.instance = m.instance AND f.lov_id = m.channel_id
    LEFT JOIN list_values l ON l.instance = m.instance AND l.lov_id = m.location_id
    LEFT JOIN list_values e ON e.instance = m.instance AND e.lov_id = m.lov_id
    WHERE m.map_type IN ('APPLY', 'LEAD_TIME', 'CENTER_PLANT')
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
