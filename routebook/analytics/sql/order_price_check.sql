WITH checked AS (
    SELECT h.instance, h.sales_center_id, h.doc_date::DATE AS business_date,
        l.qty::DECIMAL(20, 4) AS qty, l.unit_price, t.term_value AS list_price
    FROM doc_headers h
    JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
    LEFT JOIN product_terms t ON t.instance = l.instance AND t.product_id = l.product_id
        AND t.term_type = 'PRICE' AND t.active AND t.group_id = 1 AND t.uom_id = 860
        AND t.term_value IS NOT NULL AND t.effective_from <= h.doc_date
        AND coalesce(t.effective_to, TIMESTAMP 'infinity') >= h.doc_date
    WHERE h.doc_type = 'ORDER' AND h.doc_date IS NOT NULL AND l.uom_id = 860
        AND l.qty IS NOT NULL AND l.unit_price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY l.instance, l.line_id ORDER BY t.effective_from DESC, t.term_id DESC
    ) = 1
)
SELECT instance, sales_center_id, business_date, count(*) AS line_count,
    count(*) FILTER (list_price IS NULL) AS unpriced,
    count(*) FILTER (unit_price < list_price) AS below_list,
    count(*) FILTER (unit_price > list_price) AS above_list,
    round(coalesce(sum(qty * (unit_price - list_price)), 0), 4)::DECIMAL(28, 4) AS price_gap
FROM checked
GROUP BY ALL
