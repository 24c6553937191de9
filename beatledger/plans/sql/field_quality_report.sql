-- uses: typed, flags
WITH checked(field, value, is_valid) AS (
    SELECT 'date_text', date_text, ts IS NOT NULL FROM typed
    UNION ALL
    SELECT 'block', block, regexp_matches(block, '^\d{3}XX ') FROM incidents
    UNION ALL
    SELECT 'iucr', iucr, iucr IN (SELECT iucr FROM offence_codes) FROM incidents
    UNION ALL
    SELECT 'arrest', arrest, lower(trim(arrest, ' ')) IN (SELECT word FROM flags) FROM incidents
    UNION ALL
    SELECT 'beat', beat, beat IN (SELECT beat FROM beats) FROM incidents
    UNION ALL
    SELECT 'ward', ward, regexp_full_match(ward, '[1-9]|[1-4]\d|50') FROM incidents
    UNION ALL
    SELECT 'year_text', year_text, stored_year = coalesce(year(ts), stored_year) FROM typed
)
SELECT
    field,
    count(checked.field) AS n_rows,
    count(checked.field) FILTER (coalesce(trim(value, ' '), '') = '') AS n_missing,
    count(*) FILTER (trim(value, ' ') <> '' AND is_valid IS NOT TRUE) AS n_invalid,
    count(DISTINCT value) FILTER (trim(value, ' ') <> '') AS n_distinct
FROM unnest(['date_text', 'block', 'iucr', 'arrest', 'beat', 'ward', 'year_text']) AS fields(field)
LEFT JOIN checked USING (field)
GROUP BY field
