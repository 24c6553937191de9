-- uses: events
SELECT violent, beat, week_start, count(DISTINCT incident_id) AS n
FROM events
WHERE beat IS NOT NULL
GROUP BY ALL
