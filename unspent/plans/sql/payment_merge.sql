SELECT c.*, earlier.payment_rk AS previous_payment_rk
FROM corrected_cycles c
LEFT JOIN student_paid_hours earlier ON earlier.payment_id = c.payment_id
