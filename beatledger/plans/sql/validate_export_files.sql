-- uses: records
SELECT file_name, status, count(*) AS n_lines, min(line_id) AS first_line_id
FROM (
    SELECT
        file_name,
        line_id,
        CASE
            WHEN line_text = first(line_text) OVER (PARTITION BY file_name ORDER BY line_id)
                THEN 'header'
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN f IS NULL THEN 'malformed'
            WHEN NOT regexp_full_match(coalesce(f[1], ''), '\d{1,18}') THEN 'bad_id'
            WHEN ts IS NULL THEN 'bad_time'
            ELSE 'ok'
        END AS status
    FROM incident_lines
    LEFT JOIN records USING (file_name, line_id, line_text)
)
GROUP BY ALL
