-- uses: events
SELECT weekday, count(*) AS n FROM events GROUP BY ALL
