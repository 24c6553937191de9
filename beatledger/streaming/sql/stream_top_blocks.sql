-- uses: typed
SELECT
    year,
    row_number() OVER (PARTITION BY year ORDER BY n DESC, block NULLS FIRST)::INT AS position,
    block,
    n
FROM (SELECT stored_year AS year, block, count(*) AS n FROM typed GROUP BY ALL)
WHERE year IS NOT NULL
QUALIFY position <= 10
