SELECT
    CASE WHEN regexp_full_match(written, '\s*[+-]?\d+\s*') THEN try_cast(written AS INT) END
        AS written_hour,
    count(*) AS n
FROM (SELECT split_part(split_part(date_text, ' ', 2), ':', 1) AS written FROM incidents)
GROUP BY ALL
