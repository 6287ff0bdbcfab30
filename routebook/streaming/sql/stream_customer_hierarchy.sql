WITH latest AS (
    SELECT * FROM channel_changes WHERE instance = 'National' AND event_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY event_ms DESC, change_id DESC) = 1
), live AS (SELECT * FROM latest WHERE active AND change_type <> 'delete')
SELECT DISTINCT n.instance, n.lov_code AS national_code, n.lov_name AS national_name,
    a.lov_code AS account_code, a.lov_name AS account_name,
    s.lov_code AS sub_chain_code, s.lov_name AS sub_chain_name,
    f.lov_code AS format_code, f.lov_name AS format_name
FROM live n
LEFT JOIN live a ON a.lov_type = 'ACCOUNT_CHANNEL_TYPE' AND a.parent_node_id = n.node_id
LEFT JOIN live s ON s.lov_type = 'SUB_CHAIN_TYPE' AND s.parent_node_id = a.node_id
LEFT JOIN live f ON f.lov_type = 'FORMAT_CHANNEL_TYPE' AND f.parent_node_id = s.node_id
WHERE n.lov_type = 'NATIONAL_CHANNEL_TYPE' AND n.lov_code IS NOT NULL
