SELECT change_id, node_id, lov_type, lov_code, lov_name, parent_node_id, change_type,
    epoch_ms(event_ms) AT TIME ZONE 'UTC' AS event_time
FROM channel_changes
WHERE instance = 'National' AND active AND lov_type IN (
    'NATIONAL_CHANNEL_TYPE', 'ACCOUNT_CHANNEL_TYPE', 'SUB_CHAIN_TYPE', 'FORMAT_CHANNEL_TYPE'
)
