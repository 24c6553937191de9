-- The well-formed lines of any width, other than their file's header, with their fields in a list.
SELECT
    *,
    list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
        lambda raw: nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
    ) AS f
FROM (
    FROM incident_lines
    QUALIFY line_text <> first(line_text) OVER (PARTITION BY file_name ORDER BY line_id)
)
WHERE regexp_full_match(line_text || ',', '(("([^"\r\n]|"")*"|[^,"\r\n]*),)+')
