SELECT * EXCLUDE (line_id) FROM student_lines
