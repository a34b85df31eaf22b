SELECT
    CAST(booked_at AS DATE) AS booking_date, country_code, count(*) AS n_lessons,
    CAST(coalesce(sum(l.hours_booked), 0) AS DECIMAL(18, 4)) AS hours_booked
FROM stg_lessons l
LEFT JOIN stg_students USING (student_id)
WHERE booked_at IS NOT NULL
GROUP BY ALL
