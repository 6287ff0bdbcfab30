WITH places AS (SELECT * FROM list_values WHERE lov_type = 'LOCATION')
SELECT DISTINCT c.instance, c.lov_code AS country_code, c.lov_name AS country_name,
    r.lov_code AS region_code, r.lov_name AS region_name,
    a.lov_code AS area_code, a.lov_name AS area_name,
    d.lov_code AS district_code, d.lov_name AS district_name,
    z.lov_code AS zip_code, z.lov_name AS zip_name
FROM places c
JOIN places r ON r.instance = c.instance AND r.lov_parent_id = c.lov_id
LEFT JOIN places a ON a.instance = c.instance AND a.lov_parent_id = r.lov_id
LEFT JOIN places d ON d.instance = c.instance AND d.lov_parent_id = a.lov_id
LEFT JOIN places z ON z.instance = c.instance AND z.lov_parent_id = d.lov_id
WHERE c.active AND c.lov_code = 'MX'
    AND r.lov_code IN ('SRT', 'CTR', 'MTR', 'NRT', 'ZNF', 'ZND')
