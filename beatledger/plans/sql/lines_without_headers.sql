SELECT line_id, file_name, line_text
FROM incident_lines
QUALIFY line_text <> first(line_text) OVER (PARTITION BY file_name ORDER BY line_id)
