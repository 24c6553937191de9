-- uses: typed
SELECT
    ward,
    year,
    row_number() OVER (PARTITION BY ward, year ORDER BY n DESC, block)::INT AS position,
    block,
    n,
    n / sum(n) OVER (PARTITION BY ward, year) AS share
FROM (
    SELECT ward, stored_year AS year, block, count(*) AS n
    FROM typed
    WHERE stored_year IS NOT NULL AND block IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
