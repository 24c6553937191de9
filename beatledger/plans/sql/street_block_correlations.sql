WITH counts AS (
    SELECT block, year_text, count(*) AS n
    FROM incidents
    WHERE regexp_full_match(year_text, '201[5-9]') AND regexp_full_match(block, '(?s)\d{3}XX .+')
    GROUP BY ALL
), filled AS (
    SELECT block[7:] AS street, block, year_text, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT block FROM counts)
    CROSS JOIN (SELECT DISTINCT year_text FROM counts)
    LEFT JOIN counts USING (block, year_text)
)
SELECT
    a.street,
    a.block AS block_a,
    b.block AS block_b,
    sum(a.n)::BIGINT AS n_a,
    sum(b.n)::BIGINT AS n_b,
    round(corr(a.n, b.n), 9) + 0 AS corr
FROM filled a
JOIN filled b ON a.street = b.street AND a.year_text = b.year_text AND a.block < b.block
GROUP BY ALL
HAVING min(a.n) < max(a.n) AND min(b.n) < max(b.n)
