-- Every class and beat in every week of the calendar, numbered by step.
-- uses: weekly
SELECT
    violent,
    beat,
    week_start,
    coalesce(n, 0) AS n,
    row_number() OVER (PARTITION BY violent, beat ORDER BY week_start) AS step
FROM (SELECT DISTINCT violent, beat FROM weekly)
CROSS JOIN (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
    FROM weekly
) AS calendar(week_start)
LEFT JOIN weekly USING (violent, beat, week_start)
