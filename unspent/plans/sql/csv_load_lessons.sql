SELECT * EXCLUDE (line_id) FROM lesson_lines
