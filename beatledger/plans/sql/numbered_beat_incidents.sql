-- uses: typed
SELECT incident_id, beat, year_text, stored_year AS year
FROM typed
WHERE regexp_full_match(beat, '\d+')
