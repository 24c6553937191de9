-- The pooled two-sample t statistic over all wards.
-- uses: rates
SELECT
    count(rate_before) AS n1,
    count(rate_after) AS n2,
    avg(diff) AS mean_diff,
    n1 + n2 - 2 AS df,
    nullif(n1 * var_pop(rate_before) + n2 * var_pop(rate_after), 0) / df AS pooled,
    (avg(rate_before) - avg(rate_after)) / sqrt(pooled * (1 / n1 + 1 / n2)) AS t
FROM rates
