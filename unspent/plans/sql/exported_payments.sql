SELECT DISTINCT ON (payment_id) * EXCLUDE (line_id) FROM payment_lines WHERE payment_id IS NOT NULL ORDER BY line_id
