-- Every window of 200 bytes is counted. Ids are taken to be unique.
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes
    FROM documents
),
windows AS (
    SELECT doc_id, start, md5(bytes[start + 1:start + 200]) AS digest
    FROM (SELECT doc_id, bytes, unnest(range(n_bytes - 199)) AS start FROM texts)
),
stops AS (
    SELECT doc_id, start, true AS repeated
    FROM windows
    QUALIFY count(*) OVER (PARTITION BY digest) > 1
    UNION ALL
    SELECT doc_id, n_bytes, false FROM texts
),
-- What stays lies between the end of one repeated window and the next stop.
gaps AS (
    SELECT *, lag(start + 200, 1, 0) OVER (PARTITION BY doc_id ORDER BY start) AS resumed
    FROM stops
    QUALIFY start > resumed OR resumed = 0
)
SELECT
    doc_id,
    n_bytes,
    (n_bytes - sum(start - resumed))::BIGINT AS n_removed,
    count(*) FILTER (repeated) AS n_spans,
    sha256(unhex(string_agg(hex(bytes[resumed + 1:start]), '' ORDER BY start))) AS kept_sha256
FROM texts JOIN gaps USING (doc_id)
GROUP BY doc_id, n_bytes
