-- Closed cycles with positive hours, and the payment that follows each.
SELECT c.*, coalesce(n.valid_from <= p.valid_to, false) AS is_renewed, n.hours_purchased AS next_hours
FROM cycle_actual_breakage c
JOIN student_paid_hours p ON p.payment_id = c.payment_id
LEFT JOIN student_paid_hours n ON n.student_id = c.student_id AND n.payment_rk = c.payment_rk + 1
WHERE c.is_cycle_closed AND c.hours_purchased > 0
