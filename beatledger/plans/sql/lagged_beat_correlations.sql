-- uses: beat_weeks, neighbours
SELECT
    beat_a AS leader,
    beat_b AS follower,
    lag_weeks::INT AS lag_weeks,
    count(b.n) AS n_weeks,
    round(nullif(corr(a.n, b.n), 'NaN'), 9) + 0 AS corr
FROM neighbours
CROSS JOIN range(1, 6) AS lags(lag_weeks)
JOIN beat_weeks a ON a.beat = beat_a
LEFT JOIN beat_weeks b ON b.beat = beat_b AND b.week_start = a.week_start + 7 * lag_weeks::INT
WHERE beat_b IN (SELECT beat FROM beat_weeks)
GROUP BY ALL
