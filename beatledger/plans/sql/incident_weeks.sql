-- uses: events
SELECT incident_id, violent, beat, week_start FROM events WHERE beat IS NOT NULL
