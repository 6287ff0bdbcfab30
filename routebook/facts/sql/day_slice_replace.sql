WITH dated AS (SELECT *, doc_date::DATE AS business_date FROM doc_headers)
SELECT instance, doc_type, business_date, count(*) AS row_count,
    sum(amount)::DECIMAL(28, 4) AS total_amount
FROM dated
WHERE CASE
    WHEN business_date IN (DATE '2024-07-16', DATE '2024-07-17') THEN true
    WHEN business_date = DATE '2024-07-15' THEN false
    WHEN business_date = DATE '2024-07-12'
        AND NOT EXISTS (SELECT 1 FROM dated WHERE business_date = DATE '2024-07-11') THEN true
    ELSE loaded_at < TIMESTAMP '2024-07-17 07:00:00' END
GROUP BY ALL
