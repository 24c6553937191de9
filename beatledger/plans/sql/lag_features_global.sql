-- uses: events
SELECT
    *,
    lag(n, 1) OVER class AS lag_1,
    lag(n, 2) OVER class AS lag_2,
    lag(n, 3) OVER class AS lag_3,
    lag(n, 4) OVER class AS lag_4,
    lag(n, 5) OVER class AS lag_5
FROM (
    SELECT violent, beat, year, weekofyear(ts)::INT AS week, count(*) AS n
    FROM events
    WHERE beat IS NOT NULL
    GROUP BY ALL
)
WINDOW class AS (PARTITION BY violent ORDER BY year::TEXT, week::TEXT, beat)
QUALIFY row_number() OVER class > 15
