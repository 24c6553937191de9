-- uses: revisions
SELECT
    incident_id,
    revision_id,
    change_kind = 'withdraw' AS withdrawn,
    ts,
    block,
    iucr,
    arrested AS arrest,
    beat,
    ward
FROM revisions
WHERE is_latest
