-- uses: records
SELECT
    field,
    count(line_text) AS n_records,
    count(*) FILTER (csv IS DISTINCT FROM plain) AS n_differ,
    count(DISTINCT csv) AS distinct_csv,
    count(DISTINCT plain) AS distinct_plain
FROM (
    SELECT *, f[place] AS csv, nullif(split_part(line_text, ',', place), '') AS plain
    FROM (
        VALUES ('date_text', 3), ('block', 4), ('beat', 11), ('ward', 13), ('year_text', 18)
    ) AS fields(field, place)
    LEFT JOIN records ON f[1] IS DISTINCT FROM 'ID'
)
GROUP BY field
