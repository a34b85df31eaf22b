WITH cells AS (
    SELECT 'stg_students' AS model, 'student_id' AS column_name, CAST(student_id AS TEXT) AS value FROM stg_students
    UNION ALL SELECT 'stg_payments', 'payment_id', payment_id FROM stg_payments
    UNION ALL SELECT 'stg_lessons', 'lesson_id', lesson_id FROM stg_lessons
    UNION ALL SELECT 'dim_student', 'student_id', student_id FROM dim_student
    UNION ALL SELECT 'dim_date', 'date_day', date_day FROM dim_date
    UNION ALL SELECT 'student_paid_hours', 'payment_id', payment_id FROM student_paid_hours
    UNION ALL SELECT 'student_paid_hours', 'student_id', student_id FROM student_paid_hours
    UNION ALL SELECT 'lesson_allocations', 'lesson_id', lesson_id FROM lesson_allocations
    UNION ALL SELECT 'lesson_allocations', 'student_id', student_id FROM lesson_allocations
    UNION ALL SELECT 'lesson_allocations', 'payment_rk', payment_rk FROM lesson_allocations
    UNION ALL SELECT 'lesson_allocations', 'lesson_id,payment_rk', concat_ws(' ', lesson_id, payment_rk)
    FROM lesson_allocations
    UNION ALL SELECT 'student_breakage_daily', 'student_id', student_id FROM student_breakage_daily
    UNION ALL SELECT 'student_breakage_daily', 'payment_rk', payment_rk FROM student_breakage_daily
    UNION ALL SELECT 'student_breakage_daily', 'date_day', date_day FROM student_breakage_daily
    UNION ALL
    SELECT 'student_breakage_daily', 'student_id,payment_rk,date_day', concat_ws(' ', student_id, payment_rk, date_day)
    FROM student_breakage_daily
),
counted AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL),
declared (model, column_name, test_names) AS (VALUES
    ('stg_students', 'student_id', ['unique', 'not_null']),
    ('stg_payments', 'payment_id', ['unique', 'not_null']),
    ('stg_lessons', 'lesson_id', ['unique', 'not_null']),
    ('dim_student', 'student_id', ['unique', 'not_null']),
    ('dim_date', 'date_day', ['unique', 'not_null']),
    ('student_paid_hours', 'payment_id', ['unique', 'not_null']),
    ('student_paid_hours', 'student_id', ['not_null', 'relationships']),
    ('student_paid_hours', 'hours_purchased', ['hours_positive']),
    ('student_paid_hours', 'price_per_hour_usd', ['price_positive']),
    ('lesson_allocations', 'lesson_id', ['max_occurrences']),
    ('lesson_allocations', 'student_id', ['not_null', 'relationships']),
    ('lesson_allocations', 'payment_rk', ['not_null']),
    ('lesson_allocations', 'lesson_id,payment_rk', ['unique_combination']),
    ('lesson_allocations', 'remaining_cycle_hours', ['balance_not_negative']),
    ('student_breakage_daily', 'student_id', ['not_null', 'relationships']),
    ('student_breakage_daily', 'payment_rk', ['not_null']),
    ('student_breakage_daily', 'date_day', ['not_null']),
    ('student_breakage_daily', 'student_id,payment_rk,date_day', ['unique_combination']),
    ('student_breakage_daily', 'predicted_hours_used_by_cycle_end',
        ['prediction_covers_usage', 'prediction_within_purchase']),
    ('student_breakage_daily', 'predicted_breakage', ['predicted_not_negative']),
    ('student_breakage_daily', 'actual_breakage', ['actual_not_negative'])
),
found AS (
    SELECT
        model, test_name, column_name,
        CASE test_name
            WHEN 'not_null' THEN sum(n) FILTER (value IS NULL)
            WHEN 'unique' THEN count(*) FILTER (n > 1)
            WHEN 'unique_combination' THEN count(*) FILTER (n > 1)
            WHEN 'max_occurrences' THEN count(*) FILTER (n > 2)
            WHEN 'relationships' THEN (SELECT sum(n_rows) FROM check_relationships r WHERE r.model = t.model)
            ELSE (SELECT count(*) FROM check_value_rules WHERE rule = test_name)
        END AS n_found
    FROM (SELECT model, column_name, unnest(test_names) AS test_name FROM declared) t
    LEFT JOIN counted USING (model, column_name)
    GROUP BY t.model, test_name, column_name
)
SELECT model, test_name, column_name, CAST(coalesce(n_found, 0) AS BIGINT) AS failures, failures = 0 AS passed
FROM found
