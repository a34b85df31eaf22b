SELECT
    line_id, CAST(fields[1] AS BIGINT) AS lesson_id, CAST(fields[2] AS BIGINT) AS student_id,
    CAST(fields[3] AS TIMESTAMP) AS booking_ts, CAST(fields[4] AS DECIMAL(10, 2)) AS hours_booked
FROM export_fields
WHERE raw_table = 'raw_lessons' AND has_shape AND misfit IS NULL
