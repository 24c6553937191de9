-- uses: dense_weekly
SELECT
    violent,
    beat,
    week_start,
    n,
    avg(n) OVER baseline AS base_mean,
    stddev_samp(n) OVER baseline AS base_sd
FROM dense_weekly
WINDOW baseline AS (
    PARTITION BY violent, beat ORDER BY step ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING
)
QUALIFY step > 26 AND n >= 3 AND n - (base_mean + 3 * base_sd) > 1e-9
