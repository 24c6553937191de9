-- Every numbered beat in every observed year from 2015 to 2019.
WITH counts AS (
    SELECT beat, year_text::INT AS year, count(*) AS n
    FROM incidents
    WHERE regexp_full_match(year_text, '201[5-9]') AND regexp_full_match(beat, '\d+')
    GROUP BY ALL
)
SELECT beat, year, coalesce(n, 0) AS n
FROM (SELECT DISTINCT beat FROM counts)
CROSS JOIN (SELECT DISTINCT year FROM counts)
LEFT JOIN counts USING (beat, year)
