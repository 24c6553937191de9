-- Every date text of the raw incidents that is a valid time, with that time.
SELECT date_text, try_strptime(upper(date_text), '%m/%d/%Y %I:%M:%S %p') AS ts
FROM (SELECT DISTINCT date_text FROM incidents)
WHERE regexp_full_match(date_text, '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2])(:[0-5]\d){2} [AaPp][Mm]')
  AND date_text NOT LIKE '%/0000 %'
