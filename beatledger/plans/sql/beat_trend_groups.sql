-- uses: beat_years, beat_pairs
WITH RECURSIVE links AS (
    SELECT beat_a, beat_b FROM beat_pairs WHERE corr >= 0.95
    UNION ALL
    SELECT beat_b, beat_a FROM beat_pairs WHERE corr >= 0.95
), reachable(beat, other) AS (
    SELECT beat, beat FROM beat_years
    UNION
    SELECT beat, beat_b FROM reachable JOIN links ON beat_a = other
)
SELECT
    beat,
    min(other) AS group_id,
    count(*) AS group_size,
    (SELECT count(*) FROM links WHERE beat_a = beat) AS n_links
FROM reachable
GROUP BY beat
