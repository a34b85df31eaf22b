SELECT DISTINCT ON (student_id) * EXCLUDE (line_id) FROM student_lines WHERE student_id IS NOT NULL ORDER BY line_id
