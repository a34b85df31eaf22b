SELECT student_id, count(payment_id) AS n_payments, latest_cycle_end_date, student_status
FROM dim_student
LEFT JOIN stg_payments USING (student_id)
GROUP BY ALL
