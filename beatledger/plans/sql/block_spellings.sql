SELECT
    upper(regexp_replace(trim(block, ' '), ' +', ' ', 'g')) AS block_norm,
    count(*) AS n_spellings,
    sum(n_rows)::BIGINT AS n,
    first(block ORDER BY n_rows DESC, block) AS top_spelling,
    max(n_rows) AS top_n
FROM (SELECT block, count(*) AS n_rows FROM incidents WHERE trim(block, ' ') <> '' GROUP BY ALL)
GROUP BY block_norm
HAVING n_spellings > 1
