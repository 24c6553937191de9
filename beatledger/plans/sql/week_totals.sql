-- uses: events
SELECT weekofyear(ts)::INT AS iso_week, count(*) AS n FROM events GROUP BY ALL
