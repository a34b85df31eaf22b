WITH gaps AS (
    SELECT 'raw_students' AS table_name, student_id AS key_value, COLUMNS(*) IS NULL FROM raw_students
    UNION BY NAME SELECT 'raw_payments' AS table_name, payment_id AS key_value, COLUMNS(*) IS NULL FROM raw_payments
    UNION BY NAME SELECT 'raw_lessons' AS table_name, lesson_id AS key_value, COLUMNS(*) IS NULL FROM raw_lessons
)
SELECT table_name, key_value, column_name
FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (table_name, key_value)) INTO NAME column_name VALUE is_missing)
WHERE is_missing
