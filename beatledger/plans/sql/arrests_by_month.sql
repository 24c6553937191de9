-- uses: events
SELECT month, sum(n)::BIGINT AS arrests, count(*) AS years, avg(n) AS avg_arrests
FROM (SELECT month, year_text, count(*) AS n FROM events WHERE arrest GROUP BY ALL)
GROUP BY month
