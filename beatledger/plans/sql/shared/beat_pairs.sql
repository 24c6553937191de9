-- The correlation of yearly counts for every pair of beats.
-- uses: beat_years
SELECT a.beat AS beat_a, b.beat AS beat_b, round(nullif(corr(a.n, b.n), 'NaN'), 9) + 0 AS corr
FROM beat_years a
JOIN beat_years b ON a.year = b.year AND a.beat < b.beat
GROUP BY ALL
