-- uses: beat_indexes
SELECT violent, beat, beat_index FROM beat_indexes
