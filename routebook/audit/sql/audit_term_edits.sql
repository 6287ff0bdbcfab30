WITH terms AS (
    SELECT t.*, t.term_id AS source_id, p.product_code, p.product_level, p.active AS product_active
    FROM product_terms t
    LEFT JOIN products p ON p.instance = t.instance AND p.product_id = t.product_id
),
edits AS (
    SELECT 'M13_PriceMaster' AS module, group_code AS code, product_code AS description, *
    FROM terms
    WHERE term_type = 'PRICE' AND active AND uom_id = 860 AND effective_to IS NULL
        AND term_value IS NOT NULL AND product_active AND group_code <> 'Default'
    UNION ALL
    SELECT 'M15_TaxGroup', product_code, group_name, * FROM terms
    WHERE term_type = 'TAX' AND active AND product_level IS NOT NULL
    UNION ALL
    SELECT 'C21_DiscountMaster', group_code, group_name, * FROM terms
    WHERE term_type = 'DISCOUNT' AND active
    UNION ALL
    SELECT 'C24_SchemeManagementMaster', group_code, group_name, * FROM terms
    WHERE term_type = 'SCHEME'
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
