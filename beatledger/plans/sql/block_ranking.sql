SELECT
    row_number() OVER ranking AS position,
    block,
    n,
    n / sum(n) OVER () AS share,
    sum(n) OVER ranking / sum(n) OVER () AS cumulative_share
FROM (SELECT block, count(*) AS n FROM incidents GROUP BY ALL)
WINDOW ranking AS (ORDER BY n DESC, block NULLS FIRST)
