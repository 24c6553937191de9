-- uses: features
SELECT
    violent,
    predictor,
    count(*) AS n_rows,
    sqrt(avg((n - guess) ** 2)) AS rmse,
    1 - avg((n - guess) ** 2) / nullif(var_pop(n), 0) AS r2
FROM (
    SELECT violent, n, 'last' AS predictor, lag_1 AS guess FROM features
    UNION ALL
    SELECT violent, n, 'mean5', (lag_1 + lag_2 + lag_3 + lag_4 + lag_5) / 5 FROM features
)
GROUP BY ALL
