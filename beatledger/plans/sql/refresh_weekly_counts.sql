-- uses: typed, revisions
WITH states AS (
    SELECT 'old' AS state, incident_id, violent, beat, ts FROM typed
    UNION
    SELECT 'new', incident_id, violent, beat, ts FROM typed ANTI JOIN revisions USING (incident_id)
    UNION
    SELECT 'new', incident_id, violent, beat, ts
    FROM revisions
    WHERE is_latest AND change_kind <> 'withdraw'
)
SELECT
    violent,
    beat,
    date_trunc('week', ts)::DATE AS week_start,
    count(*) FILTER (state = 'old') AS n_old,
    count(*) FILTER (state = 'new') AS n_new
FROM states
WHERE beat IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
HAVING n_old <> n_new
