-- The ten blocks with the most incidents from 2017 to 2019.
SELECT row_number() OVER (ORDER BY n DESC, block NULLS FIRST)::INT AS position, block, n
FROM (
    SELECT block, count(*) AS n
    FROM incidents
    WHERE year_text IN ('2017', '2018', '2019')
    GROUP BY ALL
)
QUALIFY position <= 10
