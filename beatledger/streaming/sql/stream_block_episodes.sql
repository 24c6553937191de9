-- uses: events
WITH gaps AS (
    SELECT block, ts, date_diff('second', lag(ts) OVER (PARTITION BY block ORDER BY ts), ts) AS gap
    FROM events
    WHERE block IS NOT NULL
), labelled AS (
    SELECT *, count(*) FILTER (gap > 86400) OVER (PARTITION BY block ORDER BY ts) AS episode
    FROM gaps
)
SELECT block, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n
FROM labelled
GROUP BY block, episode
HAVING n >= 3
