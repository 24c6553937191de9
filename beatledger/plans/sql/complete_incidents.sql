-- uses: typed
SELECT *
FROM (SELECT incident_id, ts, block, iucr, arrest, beat, ward, stored_year AS year FROM typed)
WHERE COLUMNS(*) IS NOT NULL
