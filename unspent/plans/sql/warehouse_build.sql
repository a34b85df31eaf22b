WITH sizes (model, stored_as, row_count) AS (
    SELECT 'stg_students', 'view', count(*) FROM stg_students
    UNION ALL SELECT 'stg_payments', 'view', count(*) FROM stg_payments
    UNION ALL SELECT 'stg_lessons', 'view', count(*) FROM stg_lessons
    UNION ALL SELECT 'dim_date', 'table', count(*) FROM dim_date
    UNION ALL SELECT 'student_paid_hours', 'table', count(*) FROM student_paid_hours
    UNION ALL SELECT 'dim_student', 'table', count(*) FROM dim_student
    UNION ALL SELECT 'lesson_allocations', 'table', count(*) FROM lesson_allocations
    UNION ALL SELECT 'student_breakage_daily', 'table', count(*) FROM student_breakage_daily
)
SELECT model, stored_as, row_count, count(*) AS n_tests, count(*) FILTER (NOT passed) AS n_failed_tests
FROM sizes
JOIN data_test_suite USING (model)
GROUP BY ALL
