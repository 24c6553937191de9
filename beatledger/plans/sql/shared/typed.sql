-- The incidents with their time, flag, stored year and class.
-- uses: valid_times, flags, violent_codes
SELECT
    incidents.* REPLACE (meaning AS arrest),
    ts,
    CASE WHEN regexp_full_match(year_text, '\d{4}') THEN year_text::INT END AS stored_year,
    (code IS NOT NULL)::INT AS violent
FROM incidents
LEFT JOIN valid_times USING (date_text)
LEFT JOIN flags ON word = lower(trim(arrest, ' '))
LEFT JOIN violent_codes ON code = iucr
