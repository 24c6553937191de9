-- uses: beat_pairs
SELECT row_number() OVER (ORDER BY corr DESC, beat_a, beat_b)::INT AS position, *
FROM beat_pairs
WHERE corr IS NOT NULL
QUALIFY position <= 300
