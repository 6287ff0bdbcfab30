WITH pairs AS (
    SELECT t.*, m.channel_id, m.location_id
    FROM product_terms t
    JOIN mappings m ON m.instance = t.instance AND m.group_id = t.group_id
        AND m.map_type = 'APPLY' AND m.active = t.active
    WHERE t.term_type = 'SCHEME' AND t.effective_to >= TIMESTAMP '2024-07-18'
)
SELECT DISTINCT p.instance, p.group_code, p.group_name, l.lov_code AS location_code,
    l.lov_name AS location_name, p.effective_to::DATE AS ends_on
FROM pairs p
JOIN list_values l ON l.instance = p.instance AND l.lov_id = p.location_id
    AND l.lov_type = 'LOCATION' AND l.active = p.active
WHERE EXISTS (
    SELECT 1 FROM pairs q
    JOIN list_values f ON f.instance = q.instance AND f.lov_id = q.channel_id
        AND f.lov_type = 'FORMAT_CHANNEL_TYPE' AND f.active = q.active
    WHERE q.instance = p.instance AND q.group_code = p.group_code
)
