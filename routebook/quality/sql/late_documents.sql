SELECT instance, doc_type, doc_date::DATE AS business_date, count(DISTINCT header_id) AS documents,
    count(DISTINCT header_id) FILTER (loaded_at >= doc_date::DATE + INTERVAL 31 HOUR) AS late,
    max(loaded_at) AS last_arrival
FROM doc_headers
GROUP BY ALL
HAVING late > 0
