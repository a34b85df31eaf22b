SELECT
    lesson_id, student_id, n_cycles AS n_occurrences, min(payment_rk) AS first_payment_rk,
    max(payment_rk) AS last_payment_rk
FROM lesson_cycle_matches
WHERE n_cycles > 2
GROUP BY ALL
