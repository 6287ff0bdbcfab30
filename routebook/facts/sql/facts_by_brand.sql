WITH runs(today) AS (VALUES (DATE '2024-07-16'), (DATE '2024-07-17'), (DATE '2024-07-18')),
brands AS (
    SELECT p.instance, p.product_id, co.product_code AS company_code,
        co.full_description AS company_name, br.product_code AS brand_code,
        br.full_description AS brand_name
    FROM products p
    JOIN products li ON li.instance = p.instance AND li.product_id = p.parent_product_id
        AND li.active AND li.product_level = 4
    JOIN products se ON se.instance = p.instance AND se.product_id = li.parent_product_id
        AND se.active AND se.product_level = 3
    JOIN products ca ON ca.instance = p.instance AND ca.product_id = se.parent_product_id
        AND ca.active AND ca.product_level = 2
    JOIN products br ON br.instance = p.instance AND br.product_id = ca.parent_product_id
        AND br.active AND br.product_level = 1
    LEFT JOIN products co ON co.instance = p.instance AND co.product_id = br.parent_product_id
        AND co.active AND co.product_level = 6
), goods AS (
    SELECT h.*, c.center_code, c.active AS center_active, l.line_id, l.line_value, l.received_qty,
        p.product_id, p.product_code, p.active AS product_active
    FROM doc_headers h
    LEFT JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
    LEFT JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
    LEFT JOIN products p ON p.instance = l.instance AND p.product_id = l.product_id
        AND p.product_level = 5
    WHERE h.doc_date IS NOT NULL
), stored(dataset, instance, doc_date, center_code, product_id, value, trays) AS (
    SELECT 'presale_order_upsert', g.instance, doc_date, if(center_active, center_code, NULL),
        product_id, coalesce(line_value, 0), NULL
    FROM goods g
    JOIN runs ON loaded_at < today + INTERVAL 7 HOUR
        AND (today = DATE '2024-07-16' OR doc_date >= today - 1 OR delivery_date >= today)
    JOIN app_users u ON u.instance = g.instance AND u.user_id = g.user_id
        AND u.active AND u.user_type_id = 911
    WHERE doc_type = 'ORDER' AND delivery_date IS NOT NULL AND reference_no IS NOT NULL
        AND product_code IS NOT NULL AND product_active
    QUALIFY row_number() OVER (
        PARTITION BY g.instance, reference_no, product_code, doc_date::DATE
        ORDER BY today DESC, loaded_at DESC, line_id DESC
    ) = 1
    UNION ALL
    SELECT 'center_returns', instance, doc_date, center_code, if(product_active, product_id, NULL),
        coalesce(line_value, 0), NULL
    FROM goods WHERE doc_type = 'RETURN' AND active
    UNION ALL
    -- Trays are counted in ten-thousandths, because decimals are divided in floating point.
    SELECT 'goods_receipt_trays', g.instance, doc_date, center_code, g.product_id, NULL,
        sign(n) * ((2 * abs(n) + pack_size) // (2 * pack_size)) * 0.0001
    FROM (SELECT *, coalesce(received_qty::DECIMAL(28, 4) * 10000, 0)::BIGINT AS n FROM goods) g
    JOIN mappings m ON m.instance = g.instance AND m.product_id = g.product_id
        AND m.map_type = 'PACK' AND m.active AND m.lov_id = 861 AND m.pack_size > 0
    WHERE doc_type = 'RECEIPT'
)
SELECT dataset, instance, doc_date::DATE AS business_date, center_code, company_code, company_name,
    brand_code, brand_name, count(*) AS row_count, sum(value)::DECIMAL(28, 4) AS total_value,
    sum(trays)::DECIMAL(28, 4) AS received_trays
FROM stored LEFT JOIN brands USING (instance, product_id)
GROUP BY ALL
