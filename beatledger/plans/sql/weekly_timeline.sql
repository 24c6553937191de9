-- uses: weekly
SELECT row_number() OVER (ORDER BY week_start, beat, violent) AS position, * FROM weekly
