WITH latest AS (
    SELECT * FROM channel_changes WHERE event_ms IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY instance, node_id ORDER BY event_ms DESC, change_id DESC
    ) = 1
)
SELECT instance, node_id, lov_type, lov_code, lov_name, parent_node_id, active
FROM latest
WHERE change_type <> 'delete' AND (change_type <> 'update' OR active IS NOT FALSE)
