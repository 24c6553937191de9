-- The export lines that are records, with their 19 fields in a list and their time.
SELECT
    *,
    CASE
        WHEN regexp_full_match(f[3], '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2])(:[0-5]\d){2} [AaPp][Mm]')
            AND f[3] NOT LIKE '%/0000 %'
        THEN try_strptime(upper(f[3]), '%m/%d/%Y %I:%M:%S %p')
    END AS ts
FROM (
    SELECT
        *,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
            lambda raw: nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
        ) AS f
    FROM incident_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"\r\n]|"")*"|[^,"\r\n]*),){19}')
)
