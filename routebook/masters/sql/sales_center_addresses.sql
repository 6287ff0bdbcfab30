SELECT instance, center_code, a.address_type, a.street, a.city, a.pin_code
FROM (SELECT instance, center_code, unnest(addresses) AS a FROM sales_centers WHERE active)
WHERE a.active
