WITH RECURSIVE nodes(tree, instance, node_id, parent_id) AS (
    SELECT 'product', instance, product_id, parent_product_id FROM products
    UNION ALL
    SELECT 'list', instance, lov_id, lov_parent_id FROM list_values
), walks AS (
    SELECT tree, instance, node_id, [node_id] AS path, parent_id AS next_id FROM nodes
    UNION ALL
    SELECT w.tree, w.instance, w.node_id, list_append(w.path, n.node_id), n.parent_id
    FROM walks w
    JOIN nodes n ON n.tree = w.tree AND n.instance = w.instance AND n.node_id = w.next_id
    WHERE NOT list_contains(w.path, n.node_id)
)
SELECT w.tree, w.instance, w.node_id, w.path[-1] AS ancestor_id,
    (len(w.path) - 1)::INT AS distance, c.node_id IS NOT NULL AS ancestor_in_cycle
FROM walks w
LEFT JOIN walks c ON c.tree = w.tree AND c.instance = w.instance AND c.node_id = w.path[-1]
    AND c.next_id = c.node_id
