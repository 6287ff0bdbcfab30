SELECT r.instance, c.center_code, r.van_code, r.van_plate, repeat(' ', 10) AS van_type, r.active,
    r.created_date
FROM routes r
JOIN sales_centers c ON c.instance = r.instance AND c.sales_center_id = r.sales_center_id
WHERE r.van_code IS NOT NULL
