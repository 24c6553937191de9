-- Incidents per class, beat and week.
-- uses: events
SELECT violent, beat, week_start, count(*) AS n FROM events WHERE beat IS NOT NULL GROUP BY ALL
