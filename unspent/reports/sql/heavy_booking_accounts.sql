SELECT
    CAST(date_trunc('month', booked_at) AS DATE) AS month_start, student_id, count(*) AS estimated_lessons,
    CAST(sum(count(*)) OVER (PARTITION BY month_start) AS BIGINT) AS month_lessons
FROM stg_lessons
WHERE student_id IS NOT NULL AND booked_at IS NOT NULL
GROUP BY month_start, student_id
QUALIFY 100 * estimated_lessons >= month_lessons
