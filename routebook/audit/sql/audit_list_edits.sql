WITH places AS (SELECT * FROM list_values WHERE lov_type = 'LOCATION'),
entries AS (
    SELECT 'M29_PlantMaster' AS module, * FROM list_values WHERE lov_type = 'PLANT' AND active
    UNION ALL
    SELECT 'CustomerHierarchy', * FROM list_values
    WHERE lov_type = 'NATIONAL_CHANNEL_TYPE' AND active
    UNION ALL
    SELECT 'M01_LocationMaster', z.*
    FROM places z
    JOIN places d ON d.instance = z.instance AND d.lov_id = z.lov_parent_id
    JOIN places a ON a.instance = z.instance AND a.lov_id = d.lov_parent_id
    JOIN places r ON r.instance = z.instance AND r.lov_id = a.lov_parent_id
    JOIN places c ON c.instance = z.instance AND c.lov_id = r.lov_parent_id
    WHERE z.active IS NOT NULL AND c.active AND c.lov_code = 'MX'
        AND r.lov_code IN ('SRT', 'CTR', 'MTR', 'NRT', 'ZNF')
    UNION ALL
    SELECT 'M40_PoliticalGeography', * FROM list_values WHERE lov_type = 'POSTAL_CODE'
),
edits AS (SELECT *, lov_id AS source_id, lov_code AS code, lov_name AS description FROM entries),
-- The first run takes everything up to its end; the second starts at that very instant.
runs(since, until) AS (
    VALUES (TIMESTAMP '-infinity', TIMESTAMP '2024-07-17'),
        (TIMESTAMP '2024-07-17', TIMESTAMP '2024-07-18')
)
SELECT e.instance, e.module, e.code, e.modified_date, e.description, c.user_code AS creator_code,
    u.user_code AS editor_code, (min(until) OVER edit)::DATE AS ingested_on
FROM edits e
JOIN runs ON e.modified_date BETWEEN since AND until
    OR e.lov_type = 'POSTAL_CODE' AND e.created_date >= TIMESTAMP '2023-12-02'
LEFT JOIN app_users c ON c.instance = e.instance AND c.user_id = e.created_by
LEFT JOIN app_users u ON u.instance = e.instance
    AND u.user_id = try_cast(regexp_extract(e.modified_by, '^ *([0-9]+) *$', 1) AS BIGINT)
WHERE e.code IS NOT NULL AND e.modified_date IS NOT NULL
WINDOW edit AS (PARTITION BY e.instance, e.module, e.code, e.modified_date)
QUALIFY row_number() OVER (edit ORDER BY until DESC, e.source_id) = 1
