SELECT if(regexp_matches(line_text, '[\r\n]'), '', line_text) AS line_text FROM incident_lines
