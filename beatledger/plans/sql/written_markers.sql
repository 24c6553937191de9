SELECT right(date_text, 2) AS marker, count(*) AS n FROM incidents GROUP BY ALL
