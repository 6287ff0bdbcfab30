WITH RECURSIVE above(instance, location_id, path) AS (
    SELECT instance, lov_id, [lov_id] FROM list_values WHERE lov_type = 'LOCATION'
    UNION ALL
    SELECT a.instance, a.location_id, list_append(a.path, p.lov_id)
    FROM above a
    JOIN list_values e ON e.instance = a.instance AND e.lov_id = a.path[-1]
    JOIN list_values p ON p.instance = e.instance AND p.lov_id = e.lov_parent_id
        AND p.lov_type = 'LOCATION'
    WHERE NOT list_contains(a.path, p.lov_id)
), covered AS (
    SELECT r.instance, r.retailer_id, m.group_id
    FROM retailers r
    LEFT JOIN above a ON a.instance = r.instance AND a.location_id = r.location_id
    JOIN mappings m ON m.instance = r.instance AND m.map_type = 'APPLY' AND m.active
    WHERE m.retailer_id = r.retailer_id OR m.channel_id = r.format_channel_id
        OR m.location_id = a.path[-1]
    GROUP BY ALL
    HAVING count(*) FILTER (m.retailer_id = r.retailer_id AND m.is_included IS NOT TRUE) = 0
), ordered AS (
    SELECT instance, header_id, h.retailer_id, h.doc_date::DATE AS order_date, l.product_id,
        coalesce(sum(l.qty::DECIMAL(28, 4) * l.conversion_qty), 0)::DECIMAL(28, 4) AS pieces
    FROM (SELECT DISTINCT * FROM doc_headers WHERE doc_type = 'ORDER' AND active) h
    JOIN (SELECT DISTINCT * FROM doc_lines) l USING (instance, header_id)
    GROUP BY ALL
)
SELECT o.instance, o.header_id, o.product_id, t.group_id, t.term_id, t.group_code, o.pieces,
    t.buy_qty, t.get_qty,
    ((o.pieces * 10000)::BIGINT // (t.buy_qty::DECIMAL(28, 4) * 10000)::BIGINT * t.get_qty)
        ::DECIMAL(28, 4) AS free_pieces
FROM ordered o
JOIN covered c ON c.instance = o.instance AND c.retailer_id = o.retailer_id
JOIN product_terms t ON t.instance = o.instance AND t.product_id = o.product_id
    AND t.group_id = c.group_id AND t.term_type = 'SCHEME' AND t.active
WHERE t.buy_qty > 0 AND t.buy_qty <= o.pieces AND t.get_qty IS NOT NULL
    AND o.order_date BETWEEN t.effective_from::DATE AND t.effective_to::DATE
QUALIFY row_number() OVER (
    PARTITION BY o.instance, o.header_id, o.product_id, t.group_id
    ORDER BY t.buy_qty DESC, t.term_id DESC
) = 1
