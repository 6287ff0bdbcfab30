WITH arrivals AS (
    SELECT instance,
        epoch_ms(arrived_ms) AT TIME ZONE 'UTC' AT TIME ZONE 'America/Mexico_City' AS arrived
    FROM channel_changes WHERE arrived_ms IS NOT NULL
), days AS (
    SELECT instance, arrived::DATE AS date_end, count(*) AS changes, min(arrived) AS first_local
    FROM arrivals GROUP BY ALL
)
SELECT instance, date_end, date_end - 1 AS date_begin, date_end - 2 AS two_days_ago,
    date_end - 7 AS week_start, date_end - 30 AS month_start,
    (date_end - INTERVAL 6 MONTH)::DATE AS half_year_start, changes, first_local
FROM days
