WITH days(business_date) AS (VALUES (DATE '2024-07-16'), (DATE '2024-07-17')),
latest AS (
    SELECT * FROM doc_headers JOIN days ON loaded_at < business_date + INTERVAL 31 HOUR
    WHERE doc_type = 'DUE' AND reference_no IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY business_date, instance, reference_no
        ORDER BY modified_date DESC NULLS LAST, header_id DESC
    ) = 1
)
SELECT h.instance, h.business_date, '#' || h.reference_no AS invoice_no,
    h.doc_date::DATE AS invoice_date, c.center_code, r.route_code, s.retailer_code,
    s.retailer_name, h.amount, h.paid_amount, h.credit_amount, h.commission,
    (h.paid_amount + h.commission)::DECIMAL(19, 4) AS paid_with_commission,
    (h.balance_amount - h.credit_amount)::DECIMAL(19, 4) AS credit_balance
FROM latest h
JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
JOIN routes r ON r.instance = h.instance AND r.route_id = h.route_id
    AND r.sales_center_id = h.sales_center_id
LEFT JOIN retailers s ON s.instance = h.instance AND s.retailer_id = h.retailer_id
WHERE h.active AND c.active AND r.active AND EXISTS (
    SELECT 1 FROM app_users u WHERE u.instance = h.instance AND u.route_id = h.route_id AND u.active
)
