WITH counted AS (
    SELECT h.instance, h.doc_date::DATE AS business_date, c.center_code, c.warehouse_code,
        h.reference_no, pr.product_code, r.lov_code AS reason_code, l.qty, l.missing_qty,
        l.unit_price::DECIMAL(20, 4) AS price, l.line_value, k.pack_size::BIGINT AS p,
        -- Counted in ten-thousandths, because decimals are divided in floating point.
        (l.qty::DECIMAL(28, 4) * 10000)::BIGINT AS a,
        (l.excess_qty::DECIMAL(28, 4) * 10000)::BIGINT AS e,
        (l.missing_qty::DECIMAL(28, 4) * 10000)::BIGINT AS m,
        sign(a + m) * ((20 * (abs(a + m) // 10000) + p) // nullif(2 * p, 0)) AS tenths
    FROM doc_headers h
    JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
    JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
    JOIN products pr ON pr.instance = l.instance AND pr.product_id = l.product_id
        AND pr.active = l.active
    JOIN mappings k ON k.instance = l.instance AND k.product_id = l.product_id
        AND k.map_type = 'PACK' AND k.lov_id = 861 AND k.active = l.active
    LEFT JOIN list_values r ON r.instance = l.instance AND r.lov_id = l.reason_id
        AND r.lov_type = 'REASON' AND r.active = l.active
    WHERE h.doc_type = 'ADJUSTMENT' AND c.warehouse_code IS NOT NULL AND h.doc_date IS NOT NULL
)
SELECT DISTINCT instance, business_date, center_code, warehouse_code, reference_no, product_code,
    reason_code,
    CASE WHEN p > 0 THEN (a - e) // (p * 10000) ELSE 0 END AS system_trays,
    CASE WHEN p > 0 THEN (a + m) % (p * 10000) // 10000 ELSE 0 END AS system_pieces,
    round((qty + missing_qty) * price, 4)::DECIMAL(28, 4) AS system_value,
    CASE WHEN p > 0 THEN tenths // 10 ELSE 0 END AS physical_trays,
    CASE WHEN p > 0 THEN a % (p * 10000) // 10000 ELSE 0 END AS physical_pieces,
    round(qty * price, 4)::DECIMAL(28, 4) AS physical_value,
    CASE WHEN p > 0 THEN (tenths * p * 1000 - (a - e)) // (p * 10000) ELSE 0 END AS variance_trays,
    CASE WHEN p > 0 THEN m % (p * 10000) // 10000 ELSE 0 END AS variance_pieces,
    line_value AS variance_value
FROM counted
