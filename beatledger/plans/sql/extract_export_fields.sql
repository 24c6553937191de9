-- uses: readable_lines
SELECT
    line_id,
    len(f)::INT AS n_fields,
    f[3] AS date_text,
    f[4] AS block,
    f[11] AS beat,
    f[13] AS ward,
    f[18] AS year_text
FROM readable_lines
WHERE len(f) >= 18
