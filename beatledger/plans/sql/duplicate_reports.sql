-- uses: typed
SELECT
    case_number,
    count(*) AS n_rows,
    count(DISTINCT incident_id) AS n_ids,
    n_rows - n_ids AS n_repeats,
    min(incident_id) AS first_id,
    min(ts) AS first_ts
FROM typed
WHERE trim(case_number, ' ') <> ''
GROUP BY case_number
HAVING n_rows > 1
