-- uses: events
SELECT
    hour,
    CASE hour WHEN 0 THEN 12 WHEN 12 THEN 24 ELSE hour END AS hour_label,
    count(*) AS arrests,
    count(DISTINCT event_date) AS days,
    arrests / days AS avg_arrests
FROM events
WHERE arrest
GROUP BY hour
