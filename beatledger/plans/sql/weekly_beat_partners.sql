-- uses: beat_weeks
SELECT
    beat,
    row_number() OVER (PARTITION BY beat ORDER BY corr DESC, partner)::INT AS position,
    partner,
    corr
FROM (
    SELECT a.beat, b.beat AS partner, round(nullif(corr(a.n, b.n), 'NaN'), 9) + 0 AS corr
    FROM beat_weeks a
    JOIN beat_weeks b ON a.week_start = b.week_start AND a.beat <> b.beat
    GROUP BY ALL
)
WHERE corr IS NOT NULL
QUALIFY position <= 5
