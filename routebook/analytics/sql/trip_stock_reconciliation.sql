WITH moved AS (
    SELECT DISTINCT h.instance, h.parent_id AS trip_id, h.doc_type, l.line_id, l.product_id,
        coalesce(l.qty::DECIMAL(28, 4) * l.conversion_qty, 0) AS pieces,
        coalesce(l.missing_qty::DECIMAL(28, 4) * l.conversion_qty, 0) AS missing
    FROM doc_headers h
    JOIN doc_headers t ON t.instance = h.instance AND t.header_id = h.parent_id
        AND t.doc_type = 'TRIP'
    JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
    WHERE h.active AND l.product_id IS NOT NULL AND (
        h.doc_type IN ('DELIVERY', 'INVOICE', 'UNLOAD') OR h.doc_type = 'LOAD' AND h.status = 'A'
    )
)
SELECT instance, trip_id, product_id,
    sum(if(doc_type = 'LOAD', pieces, 0))::DECIMAL(28, 4) AS loaded,
    sum(if(doc_type = 'LOAD', missing, 0))::DECIMAL(28, 4) AS rejected,
    sum(if(doc_type IN ('DELIVERY', 'INVOICE'), pieces, 0))::DECIMAL(28, 4) AS handed_over,
    sum(if(doc_type = 'UNLOAD', pieces, 0))::DECIMAL(28, 4) AS unloaded,
    sum(if(doc_type = 'LOAD', pieces - missing, -pieces))::DECIMAL(28, 4) AS difference
FROM moved
GROUP BY ALL
