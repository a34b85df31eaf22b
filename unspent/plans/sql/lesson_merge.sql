WITH winners AS (
    SELECT DISTINCT ON (lesson_id) *
    FROM (SELECT * FROM raw_lessons UNION ALL BY NAME SELECT * FROM lesson_updates)
    ORDER BY changed_ts DESC NULLS LAST, update_id DESC
)
SELECT lesson_id, student_id, booking_ts AS booked_at, hours_booked, update_id AS last_update_id
FROM winners
WHERE is_deleted IS NOT TRUE
