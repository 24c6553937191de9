-- uses: events
SELECT
    month,
    strftime(ts, '%b') AS month_label,
    count(*) AS n,
    count(DISTINCT year) AS years,
    n / years AS avg_incidents
FROM events
GROUP BY month, month_label
