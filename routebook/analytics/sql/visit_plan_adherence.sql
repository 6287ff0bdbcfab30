WITH visited AS (
    SELECT DISTINCT instance, route_id, doc_date::DATE AS business_date, retailer_id, 1 AS seen
    FROM doc_headers
    WHERE doc_type = 'VISIT' AND route_id IS NOT NULL AND retailer_id IS NOT NULL
        AND doc_date IS NOT NULL
), planned AS (
    SELECT DISTINCT instance, route_id, business_date, m.retailer_id, 1 AS due
    FROM (SELECT DISTINCT instance, route_id, business_date FROM visited)
    JOIN mappings m USING (instance, route_id)
    WHERE m.map_type = 'ROUTE_RETAILER' AND m.active AND m.retailer_id IS NOT NULL
        AND contains(m.visit_plan, upper(strftime(business_date, '%a')))
        AND contains(m.visit_plan, 'wk' || least((day(business_date) + 6) // 7, 4))
)
SELECT instance, route_id, business_date, count(due) AS planned, count(seen) AS visited,
    count(*) FILTER (seen IS NULL) AS missed, count(*) FILTER (due IS NULL) AS unplanned
FROM visited FULL JOIN planned USING (instance, route_id, business_date, retailer_id)
GROUP BY ALL
