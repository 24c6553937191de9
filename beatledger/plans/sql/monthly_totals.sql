-- uses: events
SELECT year, month, count(*) AS n FROM events GROUP BY ALL
