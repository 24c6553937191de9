-- uses: events
SELECT strftime(ts, '%b') AS month_label, count(*) AS n FROM events GROUP BY ALL
