SELECT incident_id, block, year_text::INT AS year
FROM incidents
WHERE year_text IN ('2017', '2018', '2019')
