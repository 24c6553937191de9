-- uses: records
SELECT
    f[1] AS incident_id,
    f[2] AS case_number,
    f[3] AS date_text,
    f[4] AS block,
    f[5] AS iucr,
    f[6] AS primary_type,
    f[7] AS description,
    f[8] AS location_description,
    f[9] AS arrest,
    f[10] AS domestic,
    f[11] AS beat,
    f[12] AS district,
    f[13] AS ward,
    f[14] AS community_area,
    f[15] AS class_code,
    f[16] AS x_coordinate,
    f[17] AS y_coordinate,
    f[18] AS year_text,
    f[19] AS updated_on
FROM records
JOIN (SELECT file_name, arg_min(line_text, line_id) AS header FROM incident_lines GROUP BY ALL)
    USING (file_name)
WHERE line_text <> header
