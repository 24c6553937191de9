-- uses: events
SELECT ward, count(*) AS n, count(DISTINCT year) AS years, n / years AS avg_incidents
FROM events
GROUP BY ward
