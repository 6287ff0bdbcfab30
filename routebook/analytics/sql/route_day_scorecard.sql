WITH documents AS (
    SELECT *, doc_date::DATE AS business_date
    FROM (SELECT DISTINCT * FROM doc_headers)
    WHERE doc_type IN ('VISIT', 'ORDER', 'INVOICE', 'DELIVERY') AND active
        AND route_id IS NOT NULL AND doc_date IS NOT NULL
    QUALIFY doc_type <> 'ORDER' OR reference_no IS NULL OR row_number() OVER (
        PARTITION BY instance, doc_type, reference_no ORDER BY loaded_at DESC, header_id DESC
    ) = 1
), totals AS (
    SELECT instance, header_id, sum(line_value) AS value,
        sum(qty) FILTER (ordered_qty IS NOT NULL) AS delivered,
        sum(ordered_qty) FILTER (qty IS NOT NULL) AS ordered
    FROM (SELECT DISTINCT * FROM doc_lines) GROUP BY ALL
)
SELECT instance, route_id, business_date,
    count(DISTINCT retailer_id) FILTER (doc_type = 'VISIT') AS shops_visited,
    coalesce(list_unique(list_intersect(
        list(retailer_id) FILTER (doc_type = 'VISIT'),
        list(retailer_id) FILTER (doc_type IN ('ORDER', 'INVOICE'))
    )), 0)::BIGINT AS shops_sold,
    coalesce(sum(epoch_us(end_time) - epoch_us(start_time))
        FILTER (doc_type = 'VISIT' AND end_time > start_time), 0)::DOUBLE / 60e6 AS shop_minutes,
    coalesce(sum(value) FILTER (doc_type = 'ORDER'), 0)::DECIMAL(28, 4) AS order_value,
    coalesce(sum(amount) FILTER (doc_type = 'INVOICE'), 0)::DECIMAL(28, 4) AS invoiced,
    CASE WHEN sum(ordered) FILTER (doc_type = 'DELIVERY') > 0
        THEN (sum(delivered) FILTER (doc_type = 'DELIVERY'))::DOUBLE
            / (sum(ordered) FILTER (doc_type = 'DELIVERY'))::DOUBLE END AS fill_rate
FROM documents LEFT JOIN totals USING (instance, header_id)
GROUP BY instance, route_id, business_date
