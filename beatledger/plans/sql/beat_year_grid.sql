-- uses: beat_years
SELECT beat, year FROM beat_years
