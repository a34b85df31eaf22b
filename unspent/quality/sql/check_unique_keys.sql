WITH ids AS (
    SELECT 'raw_students' AS table_name, student_id AS key_value FROM raw_students
    UNION ALL SELECT 'raw_payments', payment_id FROM raw_payments
    UNION ALL SELECT 'raw_lessons', lesson_id FROM raw_lessons
)
SELECT *, count(*) AS n_occurrences FROM ids GROUP BY ALL HAVING n_occurrences > 1
