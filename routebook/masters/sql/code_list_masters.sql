SELECT instance, lov_id, lov_type, lov_code, lov_name, active,
    CASE WHEN lov_type = 'PLANT' THEN strftime(created_date, '%m/%d/%y %I:%M:%S %p')
        END AS created_text
FROM list_values
WHERE lov_type = 'POSTAL_CODE' OR active AND lov_type IN ('PLANT', 'CLAVE_PROD_TYPE')
