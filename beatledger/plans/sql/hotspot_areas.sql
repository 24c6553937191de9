WITH RECURSIVE kept AS (
    SELECT block, (x_coordinate::INT // 1000) AS x, (y_coordinate::INT // 1000) AS y
    FROM incidents
    WHERE year_text IN ('2017', '2018', '2019')
        AND regexp_full_match(x_coordinate, '\d{1,9}') AND regexp_matches(x_coordinate, '[1-9]')
        AND regexp_full_match(y_coordinate, '\d{1,9}') AND regexp_matches(y_coordinate, '[1-9]')
), hot AS (
    FROM (SELECT x, y, count(*) AS n FROM kept GROUP BY ALL)
    QUALIFY n * count(*) OVER () >= 2 * sum(n) OVER ()
), reached AS (
    SELECT x, y, x AS far_x, y AS far_y FROM hot
    UNION
    SELECT reached.x, reached.y, hot.x, hot.y
    FROM reached JOIN hot ON abs(hot.x - far_x) <= 1 AND abs(hot.y - far_y) <= 1
), areas AS (
    SELECT x, y, min([far_x, far_y]) AS area FROM reached GROUP BY ALL
)
SELECT
    row_number() OVER (ORDER BY count(*) DESC, area)::INT AS position,
    area[1] AS cell_x,
    area[2] AS cell_y,
    count(DISTINCT (x, y)) AS n_cells,
    count(*) AS n,
    count(DISTINCT block) AS n_blocks,
    count(*) / (SELECT count(*) FROM kept) AS share
FROM kept JOIN areas USING (x, y)
GROUP BY area
