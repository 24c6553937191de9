-- uses: typed
WITH years AS (
    SELECT DISTINCT stored_year AS end_year FROM typed WHERE stored_year IS NOT NULL
), spans AS (
    SELECT end_year FROM years WHERE end_year - 1 IN (FROM years) AND end_year - 2 IN (FROM years)
), leaders AS (
    SELECT
        end_year,
        row_number() OVER (PARTITION BY end_year ORDER BY count(*) DESC, block NULLS FIRST)::INT
            AS position,
        block,
        count(*) AS n
    FROM typed
    JOIN spans ON stored_year BETWEEN end_year - 2 AND end_year
    GROUP BY end_year, block
    QUALIFY position <= 10
)
SELECT leaders.*, earlier.position AS previous_position
FROM leaders
LEFT JOIN leaders earlier
    ON earlier.end_year = leaders.end_year - 1 AND earlier.block IS NOT DISTINCT FROM leaders.block
