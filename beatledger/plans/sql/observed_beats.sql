-- uses: beat_years
SELECT DISTINCT beat FROM beat_years
