SELECT m.instance, c.center_code, p.product_code, p.active, p.modified_date
FROM mappings m
JOIN products p ON p.instance = m.instance AND p.product_id = m.product_id
JOIN sales_centers c ON c.instance = m.instance AND c.sales_center_id = m.sales_center_id
WHERE m.map_type = 'CENTER_PRODUCT' AND c.active
