WITH address AS (
    SELECT instance, retailer_id, unnest(addresses, recursive := true) FROM retailers
), channel AS (
    SELECT f.instance, f.lov_id, n.lov_code AS national_code, f.lov_code AS format_code
    FROM list_values f
    JOIN list_values s ON s.instance = f.instance AND s.lov_id = f.lov_parent_id
    JOIN list_values a ON a.instance = f.instance AND a.lov_id = s.lov_parent_id
    JOIN list_values n ON n.instance = f.instance AND n.lov_id = a.lov_parent_id
    WHERE f.active AND s.active AND a.active AND n.active
        AND f.lov_type = 'FORMAT_CHANNEL_TYPE' AND s.lov_type = 'SUB_CHAIN_TYPE'
        AND a.lov_type = 'ACCOUNT_CHANNEL_TYPE' AND n.lov_type = 'NATIONAL_CHANNEL_TYPE'
)
SELECT DISTINCT r.instance, r.retailer_id, r.retailer_code, r.retailer_name, c.center_code,
    c.legal_entity_code, coalesce(m.period_days, 0) AS credit_period, s.lov_code AS segment_code,
    ch.national_code, ch.format_code, r.tax_number,
    i.street AS inv_street, i.city AS inv_city, i.pin_code AS inv_pin_code
FROM mappings m
JOIN retailers r ON r.instance = m.instance AND r.retailer_id = m.retailer_id
JOIN sales_centers c ON c.instance = m.instance AND c.sales_center_id = m.sales_center_id
LEFT JOIN address i ON i.instance = r.instance AND i.retailer_id = r.retailer_id
    AND i.active AND i.address_type = 741
LEFT JOIN channel ch ON ch.instance = r.instance AND ch.lov_id = r.format_channel_id
LEFT JOIN list_values s ON s.instance = m.instance AND s.lov_id = m.lov_id
    AND s.lov_type = 'RETAILER_SEGMENT_TYPE'
WHERE m.map_type = 'CENTER_RETAILER' AND m.active AND r.active AND c.active
