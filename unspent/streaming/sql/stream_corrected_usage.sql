SELECT
    student_id, CAST(date_trunc('month', booked_at) AS DATE) AS month_start, count(*) AS n_lessons,
    CAST(coalesce(sum(l.hours_booked), 0) AS DECIMAL(18, 4)) AS hours_booked
FROM lesson_merge l
WHERE student_id IS NOT NULL AND booked_at IS NOT NULL
GROUP BY ALL
