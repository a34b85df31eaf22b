SELECT
    c.payment_id, c.student_id, p.payment_id AS previous_payment_id,
    (epoch_us(c.valid_from) - epoch_us(p.valid_from)) / 86400e6 AS gap_days,
    CASE WHEN c.valid_from = p.valid_from THEN 'same_instant' WHEN c.valid_from < p.valid_to THEN 'early'
        ELSE 'late' END AS kind,
    (
        SELECT count(*) FROM student_paid_hours o
        WHERE o.student_id = c.student_id AND o.valid_from <= c.valid_from AND c.valid_from < o.valid_to
    ) AS n_valid_cycles
FROM student_paid_hours c
JOIN student_paid_hours p ON p.student_id = c.student_id AND p.payment_rk = c.payment_rk - 1
WHERE c.valid_from <> p.valid_to
