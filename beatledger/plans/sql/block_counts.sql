SELECT block, count(*) AS n FROM incidents WHERE year_text IN ('2017', '2018', '2019') GROUP BY ALL
