-- uses: events, beat_pairs, period_lengths
WITH blocks AS (
    SELECT nullif(block, '') AS block, count(*) AS n
    FROM incidents
    WHERE year_text IN ('2017', '2018', '2019')
    GROUP BY ALL
), cells AS (
    SELECT
        count(*) FILTER (period = 'before') / max(years) FILTER (period = 'before') AS rate_before,
        count(*) FILTER (period = 'after') / max(years) FILTER (period = 'after') AS rate_after
    FROM events
    JOIN period_lengths USING (period)
    GROUP BY nullif(ward, ''), month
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
SELECT
    'monthly_average' AS report,
    month AS position,
    NULL::TEXT AS label,
    count(*) / count(DISTINCT year) AS value
FROM events
GROUP BY month
UNION ALL
SELECT 'arrests_by_month', month, NULL, count(*) / count(DISTINCT coalesce(year_text, ''))
FROM events
WHERE arrest
GROUP BY month
UNION ALL
SELECT 'arrests_by_weekday', weekday, NULL, count(*) / count(DISTINCT event_date)
FROM events
WHERE arrest
GROUP BY weekday
UNION ALL
SELECT 'arrests_by_hour', hour, NULL, count(*) / count(DISTINCT event_date)
FROM events
WHERE arrest
GROUP BY hour
UNION ALL
SELECT 'top_blocks', row_number() OVER (ORDER BY n DESC, block NULLS FIRST)::INT AS place, block, n
FROM blocks
QUALIFY place <= 10
UNION ALL
SELECT
    'beat_correlations',
    row_number() OVER (ORDER BY corr DESC, beat_a, beat_b)::INT AS place,
    beat_a || '|' || beat_b,
    corr
FROM beat_pairs
WHERE corr IS NOT NULL
QUALIFY place <= 300
UNION ALL
SELECT 'period_comparison', unnest([1, 2, 3]), unnest(['mean_diff', 't', 'p']), unnest(figures)
FROM (SELECT [mean_diff, t, $two_sided_p] AS figures FROM test)
