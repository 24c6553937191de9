-- uses: events
SELECT
    weekday,
    count(*) AS arrests,
    count(DISTINCT event_date) AS days,
    arrests / days AS avg_arrests
FROM events
WHERE arrest
GROUP BY weekday
