-- uses: events
SELECT
    *,
    date_diff('second', max(ts) OVER earlier, ts) AS gap_seconds,
    count(*) OVER recent AS prior_7d
FROM (SELECT DISTINCT incident_id, block, ts FROM events WHERE block IS NOT NULL)
WINDOW
    earlier AS (
        PARTITION BY block ORDER BY ts
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
    ),
    recent AS (
        PARTITION BY block ORDER BY ts
        RANGE BETWEEN INTERVAL 604800 SECOND PRECEDING AND INTERVAL 1 SECOND PRECEDING
    )
