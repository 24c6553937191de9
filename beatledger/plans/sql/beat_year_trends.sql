-- uses: typed
WITH counts AS (
    SELECT beat, stored_year AS year, count(*) AS n
    FROM typed
    JOIN beats USING (beat)
    WHERE stored_year IS NOT NULL
    GROUP BY ALL
), filled AS (
    SELECT beat, year, residents, coalesce(n, 0) AS n
    FROM beats
    CROSS JOIN (SELECT DISTINCT year FROM counts)
    LEFT JOIN counts USING (beat, year)
)
SELECT
    filled.beat,
    filled.year,
    filled.n,
    filled.n - earlier.n AS change,
    change / nullif(earlier.n, 0) AS change_rate,
    CASE WHEN filled.residents > 0 THEN 1000 * filled.n / filled.residents END AS per_1000
FROM filled
LEFT JOIN filled earlier ON earlier.beat = filled.beat AND earlier.year = filled.year - 1
