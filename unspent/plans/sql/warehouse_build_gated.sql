WITH upstream (model, ancestors) AS (VALUES
    ('student_paid_hours', ['stg_payments']),
    ('dim_student', ['stg_students', 'stg_payments', 'student_paid_hours']),
    ('lesson_allocations', ['stg_payments', 'stg_lessons', 'student_paid_hours']),
    ('student_breakage_daily',
        ['stg_students', 'stg_payments', 'stg_lessons', 'dim_date', 'student_paid_hours', 'dim_student',
            'lesson_allocations'])
),
blocked AS (
    SELECT DISTINCT u.model, true AS is_blocked
    FROM upstream u
    JOIN warehouse_build b ON list_contains(ancestors, b.model) AND b.n_failed_tests > 0
)
SELECT
    model, CASE WHEN is_blocked THEN 'skipped' WHEN b.n_failed_tests > 0 THEN 'failed' ELSE 'passed' END AS status,
    if(is_blocked, NULL, b.row_count) AS row_count, if(is_blocked, NULL, b.n_failed_tests) AS n_failed_tests
FROM warehouse_build b
LEFT JOIN blocked USING (model)
