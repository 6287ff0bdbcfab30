WITH plants AS (
    SELECT *, CASE WHEN lov_name LIKE '%VELTRANO%' THEN 'VELTRANO'
        WHEN lov_name LIKE '%QUIMBRAL%' THEN 'QUIMBRAL'
        WHEN lov_name LIKE '%ZORVINA%' THEN 'ZORVINA' END AS company
    FROM list_values WHERE lov_type = 'PLANT' AND active
)
SELECT DISTINCT m.instance, c.center_code, c.center_name, p.lov_code AS plant_code,
    p.lov_name AS plant_name, left(p.company, 3) AS company_code, p.company AS company_name
FROM mappings m
JOIN plants p ON p.instance = m.instance AND p.lov_id = m.lov_id
JOIN sales_centers c ON c.instance = m.instance AND c.sales_center_id = m.sales_center_id
WHERE m.map_type = 'CENTER_PLANT' AND m.active AND c.active
