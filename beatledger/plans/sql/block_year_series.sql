WITH counts AS (
    SELECT block, year_text::INT AS year, count(*) AS n
    FROM incidents
    WHERE regexp_full_match(year_text, '201[5-9]') AND block IS NOT NULL
    GROUP BY ALL
)
SELECT block, year, dense_rank() OVER (ORDER BY year)::INT AS step, coalesce(n, 0) AS n
FROM (SELECT DISTINCT block FROM counts)
CROSS JOIN (SELECT DISTINCT year FROM counts)
LEFT JOIN counts USING (block, year)
