-- uses: events
WITH counts(profile, bucket, n) AS (
    SELECT 'month', month, count(*) FROM events WHERE arrest GROUP BY month, year_text
    UNION ALL
    SELECT 'weekday', weekday, count(*) FROM events WHERE arrest GROUP BY weekday, event_date
    UNION ALL
    SELECT 'hour', hour, count(*) FROM events WHERE arrest GROUP BY hour, event_date
)
SELECT profile, bucket, sum(n)::BIGINT AS arrests, count(*) AS units, avg(n) AS avg_arrests
FROM counts
GROUP BY ALL
