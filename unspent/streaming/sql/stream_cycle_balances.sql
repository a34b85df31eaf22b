SELECT
    payment_id, student_id, payment_rk, hours_purchased, count(lesson_id) AS n_lessons,
    CAST(coalesce(sum(a.hours_allocated), 0) AS DECIMAL(18, 4)) AS hours_allocated,
    CAST(hours_purchased - coalesce(sum(a.hours_allocated), 0) AS DECIMAL(18, 4)) AS remaining_hours
FROM student_paid_hours c
LEFT JOIN lesson_allocations a USING (student_id, payment_rk)
WHERE student_id IS NOT NULL AND c.valid_from IS NOT NULL
GROUP BY payment_id, student_id, payment_rk, hours_purchased
