-- uses: records
WITH kept AS (
    SELECT f[13] AS ward, ts, ts::DATE <= DATE '2011-05-16' AS is_before
    FROM records
    WHERE ts IS NOT NULL
), cells AS (
    SELECT
        count(*) FILTER (is_before) / max(years) FILTER (is_before) AS rate_before,
        count(*) FILTER (NOT is_before) / max(years) FILTER (NOT is_before) AS rate_after
    FROM kept
    JOIN (SELECT is_before, count(DISTINCT year(ts)) AS years FROM kept GROUP BY ALL)
        USING (is_before)
    GROUP BY ward, month(ts)
), test AS (
    SELECT
        count(rate_before) AS n1,
        count(rate_after) AS n2,
        avg(rate_before - rate_after) AS mean_diff,
        n1 + n2 - 2 AS df,
        nullif(n1 * var_pop(rate_before) + n2 * var_pop(rate_after), 0) / df AS pooled,
        (avg(rate_before) - avg(rate_after)) / sqrt(pooled * (1 / n1 + 1 / n2)) AS t
    FROM cells
)
SELECT n1 AS n_before, n2 AS n_after, mean_diff, t, df, $two_sided_p AS p FROM test
