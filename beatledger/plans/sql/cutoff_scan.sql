-- uses: events
WITH counts AS (
    SELECT ward, year, month, last_day(event_date) AS month_end, count(*) AS n
    FROM events
    GROUP BY ALL
), sides AS (
    SELECT *, month_end <= cutoff AS is_before
    FROM counts
    CROSS JOIN (SELECT DISTINCT month_end AS cutoff FROM counts)
    WHERE cutoff < (SELECT max(month_end) FROM counts)
), cells AS (
    SELECT
        cutoff,
        sum(n) FILTER (is_before) / max(years) FILTER (is_before) AS rate_before,
        sum(n) FILTER (NOT is_before) / max(years) FILTER (NOT is_before) AS rate_after
    FROM sides
    JOIN (SELECT cutoff, is_before, count(DISTINCT year) AS years FROM sides GROUP BY ALL)
        USING (cutoff, is_before)
    GROUP BY cutoff, ward, month
), test AS (
    SELECT
        cutoff,
        count(rate_before) AS n1,
        count(rate_after) AS n2,
        n1 + n2 - 2 AS df,
        nullif(n1 * var_pop(rate_before) + n2 * var_pop(rate_after), 0) / df AS pooled,
        (avg(rate_before) - avg(rate_after)) / sqrt(pooled * (1 / n1 + 1 / n2)) AS t
    FROM cells
    GROUP BY cutoff
)
SELECT cutoff, n1 AS n_before, n2 AS n_after, round(t, 9) AS t, p
FROM (SELECT *, $two_sided_p AS p FROM test)
