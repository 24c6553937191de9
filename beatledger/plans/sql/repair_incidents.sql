-- uses: valid_times
WITH tidy AS (
    SELECT DISTINCT
        incident_id,
        ts,
        iucr,
        beat,
        nullif(upper(regexp_replace(trim(block, ' '), ' +', ' ', 'g')), '') AS block,
        upper(trim(iucr, ' ')) AS bare_iucr,
        upper(trim(beat, ' ')) AS bare_beat,
        if(regexp_full_match(ward, '0*([1-9]|[1-4]\d|50)'), ltrim(ward, '0'), NULL) AS ward
    FROM incidents LEFT JOIN valid_times USING (date_text)
), donors AS (
    SELECT needy.incident_id, giver.incident_id AS donor_id, giver.ward AS donor_ward
    FROM tidy AS needy JOIN tidy AS giver USING (block)
    WHERE needy.ward IS NULL AND giver.ward IS NOT NULL AND needy.ts - giver.ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY needy.incident_id ORDER BY abs(epoch(needy.ts) - epoch(giver.ts)), donor_id
    ) = 1
)
SELECT
    incident_id,
    block,
    coalesce(
        (SELECT iucr FROM offence_codes WHERE iucr = tidy.iucr),
        (SELECT iucr FROM offence_codes WHERE iucr = repeat('0', 4 - len(bare_iucr)) || bare_iucr),
        iucr
    ) AS iucr,
    coalesce(
        (SELECT beat FROM beats WHERE beat = tidy.beat),
        (SELECT beat FROM beats WHERE beat = repeat('0', 4 - len(bare_beat)) || bare_beat),
        beat
    ) AS beat,
    coalesce(ward, donor_ward) AS ward,
    donor_id
FROM tidy LEFT JOIN donors USING (incident_id)
