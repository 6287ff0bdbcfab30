WITH edits AS (
    SELECT instance, 'GroupHeading' AS module, group_id::VARCHAR AS code,
        concat_ws(' ', term_type, group_code, group_name) AS description,
        created_by, modified_by, modified_date
    FROM term_groups
    UNION ALL
    SELECT a.instance, 'RetailerAddress', a.address_id::VARCHAR,
        concat_ws(' ', r.retailer_code, a.address_type, a.street, a.city, a.pin_code),
        a.created_by, a.modified_by, a.modified_date
    FROM retailer_addresses a
    LEFT JOIN retailers r ON r.instance = a.instance AND r.retailer_id = a.retailer_id
)
SELECT e.instance, e.module, e.code, e.modified_date, e.description, c.user_code AS creator_code,
    u.user_code AS editor_code,
    if(e.modified_date <= '2024-07-17', DATE '2024-07-17', DATE '2024-07-18') AS ingested_on
FROM edits e
LEFT JOIN app_users c ON c.instance = e.instance AND c.user_id = e.created_by
LEFT JOIN app_users u ON u.instance = e.instance
    AND u.user_id = try_cast(regexp_extract(e.modified_by, '^ *([0-9]+) *$', 1) AS BIGINT)
WHERE e.modified_date <= '2024-07-18'
