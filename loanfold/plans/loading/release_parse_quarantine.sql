SELECT * EXCLUDE (batch) FROM parsed_lines
