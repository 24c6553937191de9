-- The number of event years in each period.
-- uses: events
SELECT period, count(DISTINCT year) AS years FROM events GROUP BY ALL
