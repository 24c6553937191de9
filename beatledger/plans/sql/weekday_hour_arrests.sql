-- uses: events
WITH cells AS (
    SELECT weekday, hour, count(*) AS n, count(*) FILTER (arrest) AS arrests
    FROM events
    GROUP BY ALL
), calendar AS (
    SELECT isodow(day) AS weekday, count(*) AS days
    FROM (
        SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS day
        FROM events
    )
    GROUP BY ALL
)
SELECT
    weekday::INT AS weekday,
    hour::INT AS hour,
    coalesce(n, 0) AS n,
    coalesce(arrests, 0) AS arrests,
    coalesce(days, 0) AS days,
    coalesce(arrests, 0) / days AS avg_arrests,
    arrests / n AS arrest_share
FROM range(1, 8) AS weekdays(weekday)
CROSS JOIN range(24) AS hours(hour)
LEFT JOIN cells USING (weekday, hour)
LEFT JOIN calendar USING (weekday)
