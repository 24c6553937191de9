-- uses: records
WITH counts AS (
    SELECT f[11] AS beat, f[18] AS year, count(*) AS n
    FROM records
    WHERE regexp_full_match(f[18], '201[5-9]') AND regexp_full_match(f[11], '\d+')
    GROUP BY ALL
), filled AS (
    SELECT beat, year, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT beat FROM counts)
    CROSS JOIN (SELECT DISTINCT year FROM counts)
    LEFT JOIN counts USING (beat, year)
), pairs AS (
    SELECT a.beat AS beat_a, b.beat AS beat_b, round(nullif(corr(a.n, b.n), 'NaN'), 9) + 0 AS corr
    FROM filled a
    JOIN filled b ON a.year = b.year AND a.beat < b.beat
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY corr DESC, beat_a, beat_b)::INT AS position, *
FROM pairs
WHERE corr IS NOT NULL
QUALIFY position <= 300
