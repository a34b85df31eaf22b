SELECT
    *,
    CASE
        WHEN student_id IS NULL THEN 'no_student'
        WHEN booked_at IS NULL THEN 'no_time'
        WHEN hours_booked IS NULL OR hours_booked <= 0 THEN 'bad_hours'
    END AS problem
FROM stg_lessons
