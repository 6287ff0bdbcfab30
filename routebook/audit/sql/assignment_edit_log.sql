SELECT m.instance, m.mapping_id, m.modified_date, m.map_type, g.group_code, c.center_code,
    r.retailer_code, f.lov_code AS channel_code, l.lov_code AS location_code,
    e.lov_code AS entry_code, m.is_included, m.period_days, m.active,
    cr.user_code AS creator_code, ed.user_code AS editor_code,
    if(m.modified_date <= '2024-07-17', DATE '2024-07-17', DATE '2024-07-18') AS ingested_on
FROM mappings m
LEFT JOIN app_users cr ON cr.instance = m.instance AND cr.user_id = m.created_by
LEFT JOIN app_users ed ON ed.instance = m.instance
    AND ed.user_id = try_cast(regexp_extract(m.modified_by, '^ *([0-9]+) *$', 1) AS BIGINT)
LEFT JOIN term_groups g ON g.instance = m.instance AND g.group_id = m.group_id
LEFT JOIN sales_centers c ON c.instance = m.instance AND c.sales_center_id = m.sales_center_id
LEFT JOIN retailers r ON r.instance = m.instance AND r.retailer_id = m.retailer_id
LEFT JOIN list_values f ON f.instance = m.instance AND f.lov_id = m.channel_id
LEFT JOIN list_values l ON l.instance = m.instance AND l.lov_id = m.location_id
LEFT JOIN list_values e ON e.instance = m.instance AND e.lov_id = m.lov_id
WHERE m.map_type IN ('APPLY', 'LEAD_TIME', 'CENTER_PLANT')
    AND m.modified_date <= '2024-07-18'
