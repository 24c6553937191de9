-- uses: events
SELECT
    year,
    violent,
    count(*) AS n,
    count(*) FILTER (arrest) AS arrests,
    count(DISTINCT block) AS n_blocks,
    count(DISTINCT event_date) AS n_days,
    n / n_days AS avg_per_day
FROM events
GROUP BY year, violent
