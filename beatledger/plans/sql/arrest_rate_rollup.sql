-- uses: events
SELECT
    ['beat', 'district', NULL, 'city'][grouping(beats.district, events.beat) + 1] AS level,
    year,
    beats.district,
    events.beat,
    count(*) AS n,
    sum(violent)::BIGINT AS n_violent,
    count(*) FILTER (arrest) AS arrests,
    avg(arrest::INT) AS arrest_rate
FROM events
LEFT JOIN beats ON beats.beat = events.beat
GROUP BY year, ROLLUP (beats.district, events.beat)
