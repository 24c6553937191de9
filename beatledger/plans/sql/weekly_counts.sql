-- uses: events
SELECT violent, beat, year, weekofyear(ts)::INT AS week, count(*) AS n FROM events GROUP BY ALL
