-- uses: typed
SELECT DISTINCT
    incident_id,
    CASE
        WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}') AND written NOT LIKE '%/0000'
        THEN try_strptime(written, '%m/%d/%Y')::DATE
    END AS event_date,
    year(event_date)::INT AS year,
    month(event_date)::INT AS month,
    strftime(event_date, '%b') AS month_label,
    weekofyear(event_date)::INT AS iso_week,
    date_trunc('week', event_date)::DATE AS week_start,
    isodow(event_date)::INT AS weekday,
    ['after', 'before'][(event_date <= DATE '2011-05-16')::INT + 1] AS period,
    strftime(ts, '%p') AS meridiem,
    hour(ts)::INT AS hour,
    strftime(ts, '%I')::INT + if(meridiem = 'PM', 12, 0) AS hour_label
FROM (SELECT *, split_part(date_text, ' ', 1) AS written FROM typed)
