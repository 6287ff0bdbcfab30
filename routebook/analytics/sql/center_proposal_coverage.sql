SELECT c.instance, c.sales_center_id, c.center_code, count(DISTINCT h.header_id) AS proposals,
    count(DISTINCT h.header_id) FILTER (h.status = 'S') AS submitted,
    count(DISTINCT h.header_id) FILTER (h.status = 'A') AS accepted,
    max(h.submitted_date) AS last_submitted
FROM doc_headers h
RIGHT JOIN sales_centers c ON c.instance = h.instance AND c.sales_center_id = h.sales_center_id
    AND h.doc_type = 'PROPOSAL' AND h.delivery_date::DATE = DATE '2024-07-17'
GROUP BY ALL
