-- uses: events
SELECT hour, strftime(ts, '%I')::INT + if(hour >= 12, 12, 0) AS hour_label, count(*) AS n
FROM events
GROUP BY ALL
