-- uses: dense_weekly
WITH series AS (
    SELECT violent, beat, list({level: n::DOUBLE, squares: 0::DOUBLE} ORDER BY step) AS weeks
    FROM dense_weekly
    GROUP BY ALL
), smoothed AS (
    SELECT
        *,
        list_reduce(weeks, lambda state, week: {
            level: state.level + alpha * (week.level - state.level),
            squares: state.squares + (week.level - state.level) ** 2
        }) AS outcome
    FROM series
    CROSS JOIN unnest([0.01, 0.02, 0.05, 0.1, 0.2, 0.5]::DOUBLE[]) AS weights(alpha)
)
SELECT
    violent,
    beat,
    alpha,
    sqrt(outcome.squares / greatest(len(weeks) - 1, 1)) AS rmse,
    round(outcome.level, 9) AS forecast
FROM smoothed
QUALIFY row_number() OVER (PARTITION BY violent, beat ORDER BY round(rmse, 9), alpha) = 1
