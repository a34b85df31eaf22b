SELECT DISTINCT
    lesson_id, student_id, booked_at, hours_booked, n_cycles,
    CASE
        WHEN student_id IS NULL OR booked_at IS NULL THEN 'missing_key'
        WHEN n_cycles = 0 THEN 'no_cycle'
        WHEN n_cycles > 2 THEN 'too_many_cycles'
        ELSE 'no_hours'
    END AS reason
FROM lesson_cycle_matches
ANTI JOIN lesson_allocations USING (lesson_id)
