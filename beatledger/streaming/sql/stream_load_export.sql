-- uses: records, flags
SELECT
    line_id,
    f[1]::BIGINT AS incident_id,
    ts,
    f[4] AS block,
    f[5] AS iucr,
    meaning AS arrest,
    f[11] AS beat,
    f[13] AS ward,
    CASE WHEN regexp_full_match(f[18], '\d{4}') THEN f[18]::INT END AS year
FROM records
LEFT JOIN flags ON word = lower(trim(f[9], ' '))
WHERE regexp_full_match(f[1], '\d{1,18}')
