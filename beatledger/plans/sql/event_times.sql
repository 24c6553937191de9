-- uses: typed
SELECT incident_id, ts, ts::DATE AS event_date FROM typed
