-- The incidents with a valid time, and their calendar fields.
-- uses: typed
SELECT
    *,
    ts::DATE AS event_date,
    year(ts)::INT AS year,
    month(ts)::INT AS month,
    isodow(ts)::INT AS weekday,
    hour(ts)::INT AS hour,
    date_trunc('week', ts)::DATE AS week_start,
    CASE WHEN ts::DATE <= DATE '2011-05-16' THEN 'before' ELSE 'after' END AS period
FROM typed
WHERE ts IS NOT NULL
