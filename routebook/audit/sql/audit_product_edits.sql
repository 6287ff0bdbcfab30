WITH runs(since, until) AS (
    VALUES (DATE '-infinity', DATE '2024-07-17'), (DATE '2024-07-17', DATE '2024-07-18')
)
SELECT p.instance, '01_Product' AS module, p.product_code AS code, p.modified_date,
    p.full_description AS description, c.user_code AS creator_code, u.user_code AS editor_code,
    u.first_name || ' ' || u.last_name AS editor_name, a.log_id, a.ip_address, a.activity_code,
    a.module_name, until AS ingested_on
FROM products p
JOIN runs ON p.modified_date::DATE BETWEEN since AND until
JOIN activity_log a ON a.instance = p.instance
    AND a.user_id = try_cast(regexp_extract(p.modified_by, '^ *([0-9]+) *$', 1) AS BIGINT)
    AND date_trunc('minute', a.log_date) = date_trunc('minute', p.modified_date)
LEFT JOIN app_users c ON c.instance = p.instance AND c.user_id = p.created_by
LEFT JOIN app_users u ON u.instance = p.instance AND u.user_id = a.user_id
WHERE a.log_type = 'ACTIVITY' AND a.module_name IS NOT NULL
