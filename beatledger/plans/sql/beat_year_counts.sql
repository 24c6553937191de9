-- uses: beat_years
SELECT beat, year, n FROM beat_years WHERE n > 0
