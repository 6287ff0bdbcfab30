WITH RECURSIVE reached AS (
    SELECT instance, product_id, product_id AS ancestor_id FROM products
    UNION
    SELECT r.instance, r.product_id, p.parent_product_id
    FROM reached r JOIN products p ON p.instance = r.instance AND p.product_id = r.ancestor_id
), ordered AS (
    SELECT DISTINCT l.*, date_trunc('month', h.doc_date)::DATE AS order_month
    FROM doc_headers h JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
    WHERE h.doc_type = 'ORDER' AND h.active AND h.doc_date IS NOT NULL
)
SELECT p.instance, p.product_id, o.order_month, p.product_code, p.product_level,
    count(*) AS line_count,
    coalesce(sum(o.qty::DECIMAL(28, 4) * o.conversion_qty), 0)::DECIMAL(28, 4) AS pieces,
    coalesce(sum(o.line_value), 0)::DECIMAL(28, 4) AS order_value
FROM ordered o
JOIN reached r ON r.instance = o.instance AND r.product_id = o.product_id
JOIN products p ON p.instance = r.instance AND p.product_id = r.ancestor_id
GROUP BY ALL
