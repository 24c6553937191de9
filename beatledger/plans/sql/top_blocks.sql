-- uses: records
SELECT row_number() OVER (ORDER BY n DESC, block NULLS FIRST)::INT AS position, block, n
FROM (
    SELECT f[4] AS block, count(*) AS n
    FROM records
    WHERE f[18] IN ('2017', '2018', '2019')
    GROUP BY ALL
)
QUALIFY position <= 10
