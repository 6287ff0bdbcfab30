SELECT instance, product_id, product_code, full_description,
    CASE WHEN sale_attribute = 1 THEN 'No Salable' WHEN sale_attribute <> 1 THEN 'No Returnable'
        ELSE 'Salable' END AS salable_flag,
    sequence_no, modified_date
FROM products WHERE active AND product_level = 5
