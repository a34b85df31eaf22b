SELECT lesson_id, payment_id, student_id, booked_at, hours_booked, valid_from, valid_to, price_per_hour_usd
FROM lesson_cycle_matches
JOIN student_paid_hours USING (student_id, payment_rk)
