-- uses: typed
SELECT incident_id, ts, year_text FROM typed WHERE arrest
