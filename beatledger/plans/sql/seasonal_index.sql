-- uses: events
SELECT *, avg_incidents / avg(avg_incidents) OVER (PARTITION BY category) AS seasonal_index
FROM (
    SELECT
        offence_codes.primary_type AS category,
        month,
        count(*) AS n,
        count(*) / count(DISTINCT year) AS avg_incidents
    FROM events
    LEFT JOIN offence_codes USING (iucr)
    GROUP BY ALL
)
