WITH RECURSIVE carried AS (
    SELECT student_id, payment_rk, CAST(0 AS DECIMAL(18, 4)) AS carried_in
    FROM cycle_renewals c
    WHERE NOT EXISTS (SELECT 1 FROM cycle_renewals p
        WHERE p.student_id = c.student_id AND p.payment_rk = c.payment_rk - 1)
    UNION ALL
    SELECT
        student_id, payment_rk + 1,
        if(is_renewed, least(hours_purchased, greatest(carried_in + hours_purchased - hours_used, 0)), 0)
    FROM carried
    JOIN cycle_renewals USING (student_id, payment_rk)
)
SELECT
    c.student_id, c.payment_rk, own.carried_in, successor.carried_in AS carried_out,
    CAST(greatest(own.carried_in + hours_purchased - hours_used, 0) - carried_out AS DECIMAL(18, 4))
        AS rollover_breakage,
    actual_breakage
FROM cycle_renewals c
JOIN carried own ON own.student_id = c.student_id AND own.payment_rk = c.payment_rk
JOIN carried successor ON successor.student_id = c.student_id AND successor.payment_rk = c.payment_rk + 1
