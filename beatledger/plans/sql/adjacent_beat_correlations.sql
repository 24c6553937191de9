-- uses: beat_pairs, neighbours
SELECT row_number() OVER (ORDER BY corr DESC, beat_a, beat_b)::INT AS position, *
FROM beat_pairs
JOIN neighbours USING (beat_a, beat_b)
WHERE corr IS NOT NULL
