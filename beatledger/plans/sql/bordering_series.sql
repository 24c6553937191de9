-- uses: beat_years, neighbours
SELECT
    beat_a,
    beat_b,
    string_agg(a.n, ',' ORDER BY a.year) AS series_a,
    string_agg(b.n, ',' ORDER BY a.year) AS series_b
FROM neighbours
JOIN beat_years a ON a.beat = beat_a
JOIN beat_years b ON b.beat = beat_b AND b.year = a.year
WHERE beat_a < beat_b
GROUP BY ALL
