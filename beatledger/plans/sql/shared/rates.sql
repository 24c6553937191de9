-- Each ward and month's count and annual rate in both periods.
-- uses: events, period_lengths
SELECT
    ward,
    month,
    count(*) FILTER (period = 'before') AS n_before,
    count(*) FILTER (period = 'after') AS n_after,
    n_before / max(years) FILTER (period = 'before') AS rate_before,
    n_after / max(years) FILTER (period = 'after') AS rate_after,
    rate_before - rate_after AS diff
FROM events
JOIN period_lengths USING (period)
GROUP BY ward, month
