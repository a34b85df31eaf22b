WITH timed AS (SELECT * FROM student_paid_hours WHERE student_id IS NOT NULL AND valid_from IS NOT NULL),
openers AS (
    SELECT student_id, payment_rk, row_number() OVER (PARTITION BY student_id ORDER BY payment_rk) AS spell_no
    FROM timed c
    WHERE NOT EXISTS (
        SELECT 1 FROM timed p WHERE p.student_id = c.student_id AND p.payment_rk < c.payment_rk
            AND p.valid_to >= c.valid_from)
)
SELECT
    c.student_id, spell_no, min(valid_from) AS spell_start, max(valid_to) AS spell_end, count(*) AS n_payments,
    CAST(coalesce(sum(c.hours_purchased), 0) AS DECIMAL(18, 4)) AS hours_purchased,
    spell_end <= TIMESTAMP '$as_of' AS has_ended
FROM timed c
ASOF JOIN openers o ON o.student_id = c.student_id AND c.payment_rk >= o.payment_rk
GROUP BY c.student_id, spell_no
