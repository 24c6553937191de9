-- uses: features
SELECT violent, beat, 1 - avg((n - lag_1) ** 2) / nullif(var_pop(n), 0) AS r2
FROM features
GROUP BY ALL
