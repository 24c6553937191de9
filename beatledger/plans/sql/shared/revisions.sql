-- Each revision once, with its time, flag and class.
-- uses: flags, violent_codes
SELECT DISTINCT
    incident_revisions.*,
    CASE
        WHEN regexp_full_match(
                date_text, '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2])(:[0-5]\d){2} [AaPp][Mm]'
            ) AND date_text NOT LIKE '%/0000 %'
        THEN try_strptime(upper(date_text), '%m/%d/%Y %I:%M:%S %p')
    END AS ts,
    meaning AS arrested,
    (code IS NOT NULL)::INT AS violent,
    revision_id = max(revision_id) OVER (PARTITION BY incident_id) AS is_latest
FROM incident_revisions
LEFT JOIN flags ON word = lower(trim(arrest, ' '))
LEFT JOIN violent_codes ON code = iucr
