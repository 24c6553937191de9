-- uses: beat_pairs
SELECT beat_a, beat_b, corr FROM beat_pairs
