-- uses: dense_weekly
SELECT
    * EXCLUDE (step),
    lag(n, 1) OVER series AS lag_1,
    lag(n, 2) OVER series AS lag_2,
    lag(n, 3) OVER series AS lag_3,
    lag(n, 4) OVER series AS lag_4,
    lag(n, 5) OVER series AS lag_5
FROM dense_weekly
WINDOW series AS (PARTITION BY violent, beat ORDER BY week_start)
QUALIFY step > 5
