SELECT
    CASE
        WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}') AND written NOT LIKE '%/0000'
        THEN try_strptime(written, '%m/%d/%Y')::DATE
    END AS event_date,
    count(*) AS n
FROM (SELECT split_part(date_text, ' ', 1) AS written FROM incidents)
GROUP BY ALL
