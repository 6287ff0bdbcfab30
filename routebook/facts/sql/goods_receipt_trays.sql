WITH received AS (
    SELECT h.instance, h.doc_date::DATE AS business_date, c.center_code, h.reference_no,
        p.product_code, p.full_description, m.pack_size,
        -- Counted in ten-thousandths, because decimals are divided in floating point.
        [coalesce(q::DECIMAL(28, 4) * 10000, 0)::BIGINT
            FOR q IN [l.qty, l.received_qty, l.damaged_qty, l.excess_qty, l.missing_qty]] AS units
    FROM doc_headers h
    JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
    JOIN products p ON p.instance = l.instance AND p.product_id = l.product_id
        AND p.product_level = 5
    JOIN mappings m ON m.instance = p.instance AND m.product_id = p.product_id
        AND m.map_type = 'PACK' AND m.active AND m.lov_id = 861 AND m.pack_size > 0
    LEFT JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
    WHERE h.doc_type = 'RECEIPT' AND h.doc_date IS NOT NULL
), split AS (
    SELECT *,
        [(sign(n) * ((2 * abs(n) + pack_size) // (2 * pack_size)) * 0.0001)::DECIMAL(18, 4)
            FOR n IN units] AS trays,
        [(n % (pack_size::BIGINT * 10000) * 0.0001)::DECIMAL(18, 4) FOR n IN units] AS pieces
    FROM received
)
SELECT instance, business_date, center_code, reference_no, product_code, full_description,
    trays[1] AS expected_trays, pieces[1] AS expected_pieces,
    trays[2] AS received_trays, pieces[2] AS received_pieces,
    trays[3] AS damaged_trays, pieces[3] AS damaged_pieces,
    trays[4] AS excess_trays, pieces[4] AS excess_pieces,
    trays[5] AS missing_trays, pieces[5] AS missing_pieces
FROM split
