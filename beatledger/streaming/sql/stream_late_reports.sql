-- uses: revisions
SELECT
    week_start,
    count(*) FILTER (received_at < week_start + INTERVAL 14 DAY) AS n_on_time,
    count(*) FILTER (received_at >= week_start + INTERVAL 14 DAY) AS n_late,
    max(received_at) AS last_received
FROM (SELECT *, date_trunc('week', ts)::DATE AS week_start FROM revisions)
WHERE change_kind = 'add' AND ts IS NOT NULL
GROUP BY week_start
