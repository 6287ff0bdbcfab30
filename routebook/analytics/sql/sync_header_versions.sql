WITH requests AS (
    SELECT DISTINCT instance, log_id, log_date::DATE AS business_date, version_code,
        CASE WHEN json_valid(request_header) THEN request_header ->> '$.VersionCode'
            END AS header_version
    FROM activity_log WHERE log_type = 'SYNC' AND log_date IS NOT NULL
)
SELECT instance, business_date, header_version, count(*) AS requests,
    count(*) FILTER (header_version <> version_code) AS mismatches
FROM requests
GROUP BY ALL
