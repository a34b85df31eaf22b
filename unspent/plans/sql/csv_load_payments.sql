SELECT * EXCLUDE (line_id) FROM payment_lines
