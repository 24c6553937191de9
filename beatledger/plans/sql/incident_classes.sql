-- uses: typed
SELECT incident_id, iucr, violent FROM typed
