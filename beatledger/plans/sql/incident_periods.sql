-- uses: events
SELECT incident_id, ward, event_date, period FROM events
