WITH pairs AS (
    SELECT lesson_id, payment_rk, hours_purchased, count(*) OVER (PARTITION BY lesson_id) AS n
    FROM stg_lessons
    JOIN student_paid_hours USING (student_id)
    WHERE valid_from <= booked_at AND booked_at < valid_to
)
SELECT l.*, payment_rk, hours_purchased, coalesce(n, 0) AS n_cycles
FROM stg_lessons l
LEFT JOIN pairs p ON p.lesson_id = l.lesson_id
