WITH plans AS (
    SELECT r.retailer_code, c.center_code, m.active AND r.active AND c.active AS all_active
    FROM mappings m
    LEFT JOIN retailers r ON r.instance = m.instance AND r.retailer_id = m.retailer_id
    LEFT JOIN sales_centers c ON c.instance = m.instance AND c.sales_center_id = m.sales_center_id
    WHERE m.map_type = 'ROUTE_RETAILER'
), counts(dataset, rule, passed, size) AS (
    SELECT 'retailers', 'valid_retailer_code', count(retailer_code), count(*) FROM retailers
    UNION ALL
    SELECT 'retailers', 'valid_retailer_name', count(retailer_name), count(*) FROM retailers
    UNION ALL
    SELECT 'retailers', 'has_delivery_address', count(*) FILTER (len([
        a FOR a IN addresses
        IF a.active AND a.address_type = 742 AND (a.street IS NOT NULL OR a.city IS NOT NULL)
    ]) > 0), count(*) FROM retailers
    UNION ALL
    SELECT 'skus', 'valid_product_code', count(product_code), count(*)
    FROM products WHERE product_level = 5
    UNION ALL
    SELECT 'visit_plans', 'valid_retailer_code', count(retailer_code), count(*) FROM plans
    UNION ALL
    SELECT 'visit_plans', 'valid_sales_center', count(center_code), count(*) FROM plans
    UNION ALL
    SELECT 'visit_plans', 'active_records_only', count(*) FILTER (all_active), count(*) FROM plans
    UNION ALL
    SELECT 'tray_vouchers', 'valid_org', count(c.legal_entity_code), count(*)
    FROM doc_headers h
    JOIN doc_lines l ON l.instance = h.instance AND l.header_id = h.header_id
    LEFT JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
    WHERE h.doc_type = 'TRAY_VOUCHER'
)
SELECT dataset, rule, passed, size - passed AS failed FROM counts
