WITH moments AS (
    SELECT 'raw_payments' AS table_name, student_id, payment_ts AS event_ts, payment_id AS id FROM raw_payments
    UNION SELECT 'raw_lessons', student_id, booking_ts, lesson_id FROM raw_lessons
)
SELECT table_name, student_id, event_ts, count(*) AS n_ids, min(id) AS first_id, max(id) AS last_id
FROM moments
WHERE student_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY ALL
HAVING n_ids > 1
