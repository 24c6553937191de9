-- uses: features
WITH indexed AS (
    SELECT
        violent,
        beat,
        row_number() OVER (PARTITION BY violent ORDER BY count(*) DESC, beat) - 1 AS beat_index
    FROM features
    WHERE week_start < DATE '2016-01-01'
    GROUP BY violent, beat
), sized AS (
    SELECT *, (SELECT count(*) FROM indexed known WHERE known.violent = features.violent) AS k
    FROM features
    LEFT JOIN indexed USING (violent, beat)
)
SELECT
    violent,
    beat,
    week_start,
    unnest([coalesce(beat_index, k), k + 1, k + 2, k + 3, k + 4, k + 5])::INT AS slot,
    unnest([1, lag_1, lag_2, lag_3, lag_4, lag_5])::DOUBLE AS value,
    (k + 6)::INT AS vector_size
FROM sized
