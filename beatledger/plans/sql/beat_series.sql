-- uses: beat_years
SELECT beat, string_agg(n, ',' ORDER BY year) AS series FROM beat_years GROUP BY beat
