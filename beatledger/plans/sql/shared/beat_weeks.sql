-- Every numbered beat in every week of the calendar.
-- uses: events
WITH counts AS (
    SELECT beat, week_start, count(*) AS n
    FROM events
    WHERE regexp_full_match(beat, '\d+')
    GROUP BY ALL
)
SELECT beat, week_start, coalesce(n, 0) AS n
FROM (SELECT DISTINCT beat FROM counts)
CROSS JOIN (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
    FROM counts
) AS calendar(week_start)
LEFT JOIN counts USING (beat, week_start)
