WITH mentions AS (
    SELECT 'student_paid_hours' AS model, student_id FROM student_paid_hours
    UNION ALL SELECT 'lesson_allocations', student_id FROM lesson_allocations
    UNION ALL SELECT 'student_breakage_daily', student_id FROM student_breakage_daily
)
SELECT *, count(*) AS n_rows
FROM mentions
WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM dim_student)
GROUP BY ALL
