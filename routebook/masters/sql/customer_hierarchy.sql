WITH live AS (SELECT * FROM list_values WHERE active)
SELECT DISTINCT n.instance, n.lov_code AS national_code, n.lov_name AS national_name,
    a.lov_code AS account_code, a.lov_name AS account_name,
    s.lov_code AS sub_chain_code, s.lov_name AS sub_chain_name,
    f.lov_code AS format_code, f.lov_name AS format_name
FROM live n
LEFT JOIN live a ON a.instance = n.instance AND a.lov_parent_id = n.lov_id
    AND a.lov_type = 'ACCOUNT_CHANNEL_TYPE'
LEFT JOIN live s ON s.instance = n.instance AND s.lov_parent_id = a.lov_id
    AND s.lov_type = 'SUB_CHAIN_TYPE'
LEFT JOIN live f ON f.instance = n.instance AND f.lov_parent_id = s.lov_id
    AND f.lov_type = 'FORMAT_CHANNEL_TYPE'
WHERE n.lov_type = 'NATIONAL_CHANNEL_TYPE'
