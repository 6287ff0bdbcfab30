WITH changes AS (
    SELECT * FROM channel_changes WHERE instance = 'National' AND active AND event_ms IS NOT NULL
)
SELECT n.change_id AS national_change_id, n.lov_code AS national_code,
    a.change_id AS account_change_id, a.lov_code AS account_code,
    s.change_id AS sub_chain_change_id, s.lov_code AS sub_chain_code,
    f.change_id AS format_change_id, f.lov_code AS format_code,
    epoch_ms(n.event_ms) AT TIME ZONE 'UTC' AS event_time
FROM changes n
LEFT JOIN changes a ON a.lov_type = 'ACCOUNT_CHANNEL_TYPE' AND a.parent_node_id = n.node_id
    AND a.event_ms BETWEEN n.event_ms AND n.event_ms + 3600000
LEFT JOIN changes s ON s.lov_type = 'SUB_CHAIN_TYPE' AND s.parent_node_id = a.node_id
    AND s.event_ms BETWEEN a.event_ms AND a.event_ms + 3600000
LEFT JOIN changes f ON f.lov_type = 'FORMAT_CHANNEL_TYPE' AND f.parent_node_id = s.node_id
    AND f.event_ms BETWEEN s.event_ms AND s.event_ms + 3600000
WHERE n.lov_type = 'NATIONAL_CHANNEL_TYPE' AND n.lov_code IS NOT NULL
