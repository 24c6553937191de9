-- uses: features
SELECT violent, beat, sqrt(avg((n - lag_1) ** 2)) AS rmse FROM features GROUP BY ALL
