SELECT DISTINCT ON (lesson_id) * EXCLUDE (line_id) FROM lesson_lines WHERE lesson_id IS NOT NULL ORDER BY line_id
