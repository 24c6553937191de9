SELECT nullif(parts[1], '') AS month_part, nullif(parts[3], '') AS year_part, count(*) AS n
FROM (SELECT string_split(split_part(date_text, ' ', 1), '/') AS parts FROM incidents)
GROUP BY ALL
