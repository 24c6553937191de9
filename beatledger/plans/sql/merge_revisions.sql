-- uses: revisions
SELECT incident_id, revision_id, date_text, block, iucr, arrest, beat, ward, year_text
FROM revisions
WHERE is_latest AND change_kind <> 'withdraw'
UNION
SELECT incident_id, NULL, date_text, block, iucr, arrest, beat, ward, year_text
FROM incidents
ANTI JOIN revisions USING (incident_id)
