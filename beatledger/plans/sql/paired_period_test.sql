-- uses: events, period_lengths
WITH pairs AS (
    SELECT
        violent,
        count(*) FILTER (period = 'before') / max(years) FILTER (period = 'before')
            - count(*) FILTER (period = 'after') / max(years) FILTER (period = 'after') AS d
    FROM events
    JOIN period_lengths USING (period)
    GROUP BY violent, ward, month
), test AS (
    SELECT
        violent,
        count(*) AS n_pairs,
        avg(d) AS mean_diff,
        CASE WHEN max(d) - min(d) > 1e-12 THEN avg(d) / sqrt(var_samp(d) / count(*)) END AS t,
        count(*) - 1 AS df
    FROM pairs
    WHERE d IS NOT NULL
    GROUP BY violent
)
SELECT *, $two_sided_p AS p FROM test
