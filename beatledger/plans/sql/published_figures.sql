-- uses: overall_test
SELECT
    unnest(['Mean difference (before minus after)', 't statistic', 'Two-sided p-value']) AS label,
    unnest([mean_diff, t, p]) AS value
FROM (SELECT *, $two_sided_p AS p FROM overall_test)
