-- uses: features, beat_indexes
SELECT violent, beat, week_start, beat_index AS slot, 1::DOUBLE AS value, n_beats + 1 AS vector_size
FROM features
JOIN beat_indexes USING (violent, beat)
