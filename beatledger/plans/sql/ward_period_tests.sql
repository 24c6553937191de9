-- uses: rates
WITH test AS (
    SELECT
        ward,
        count(rate_before) AS n1,
        count(rate_after) AS n2,
        n1 + n2 - 2 AS df,
        nullif(n1 * var_pop(rate_before) + n2 * var_pop(rate_after), 0) / df AS pooled,
        (avg(rate_before) - avg(rate_after)) / sqrt(pooled * (1 / n1 + 1 / n2)) AS t
    FROM rates
    GROUP BY ward
), ranked AS (
    SELECT *, p * count(p) OVER () / row_number() OVER (ORDER BY p NULLS LAST) AS scaled
    FROM (SELECT *, $two_sided_p AS p FROM test)
)
SELECT
    ward,
    n1 AS n_before,
    n2 AS n_after,
    round(t, 9) AS t,
    p,
    (SELECT min(scaled) FROM ranked other WHERE other.p >= ranked.p) AS q
FROM ranked
