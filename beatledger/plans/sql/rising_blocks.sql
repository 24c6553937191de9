SELECT row_number() OVER (ORDER BY rise DESC, block)::INT AS position, *
FROM (
    SELECT
        block,
        count(*) FILTER (year_text IN ('2014', '2015', '2016')) AS n_earlier,
        count(*) FILTER (year_text IN ('2017', '2018', '2019')) AS n_recent,
        n_recent - n_earlier AS rise,
        n_recent / nullif(n_earlier, 0) AS ratio
    FROM incidents
    WHERE block IS NOT NULL
    GROUP BY block
)
WHERE rise > 0
QUALIFY position <= 100
