WITH address AS (
    SELECT instance, retailer_id, unnest(addresses, recursive := true) FROM retailers
), contact AS (
    SELECT instance, retailer_id, unnest(contacts, recursive := true) FROM retailers
), channel AS (
    SELECT f.instance, f.lov_id, n.lov_code AS national_code, a.lov_code AS account_code,
        s.lov_code AS sub_chain_code, f.lov_code AS format_code
    FROM list_values f
    JOIN list_values s ON s.instance = f.instance AND s.lov_id = f.lov_parent_id
    JOIN list_values a ON a.instance = f.instance AND a.lov_id = s.lov_parent_id
    JOIN list_values n ON n.instance = f.instance AND n.lov_id = a.lov_parent_id
    WHERE f.active AND s.active AND a.active AND n.active
        AND f.lov_type = 'FORMAT_CHANNEL_TYPE' AND s.lov_type = 'SUB_CHAIN_TYPE'
        AND a.lov_type = 'ACCOUNT_CHANNEL_TYPE' AND n.lov_type = 'NATIONAL_CHANNEL_TYPE'
)
SELECT DISTINCT r.instance, r.retailer_code, r.retailer_name, ch.national_code, ch.account_code,
    ch.sub_chain_code, ch.format_code, l.lov_code AS location_code,
    d.street AS del_street, d.city AS del_city, d.pin_code AS del_pin_code,
    i.street AS inv_street, i.city AS inv_city, i.pin_code AS inv_pin_code,
    p.first_name AS primary_contact, s.first_name AS secondary_contact, r.tax_number,
    t.lov_code AS tax_regime, 0::DECIMAL(10, 4) AS invoice_limit, r.active, r.created_date
FROM retailers r
LEFT JOIN address d ON d.instance = r.instance AND d.retailer_id = r.retailer_id
    AND d.active AND d.address_type = 742
LEFT JOIN address i ON i.instance = r.instance AND i.retailer_id = r.retailer_id
    AND i.active AND i.address_type = 741
LEFT JOIN contact p ON p.instance = r.instance AND p.retailer_id = r.retailer_id
    AND p.active AND p.is_primary
LEFT JOIN contact s ON s.instance = r.instance AND s.retailer_id = r.retailer_id
    AND s.active AND NOT s.is_primary
LEFT JOIN channel ch ON ch.instance = r.instance AND ch.lov_id = r.format_channel_id
LEFT JOIN list_values l ON l.instance = r.instance AND l.lov_id = r.location_id
    AND l.lov_type = 'LOCATION'
LEFT JOIN list_values t ON t.instance = r.instance AND t.lov_id = r.tax_regime_id
    AND t.lov_type = 'TAX_SYSTEM_TYPE' AND t.active
