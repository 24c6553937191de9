-- Each class's beats from 0, by descending number of feature rows.
-- uses: features
SELECT
    violent,
    beat,
    row_number() OVER (PARTITION BY violent ORDER BY count(*) DESC, beat)::INT - 1 AS beat_index,
    count(*) OVER (PARTITION BY violent)::INT AS n_beats
FROM features
GROUP BY violent, beat
