SELECT
    line_id, CAST(fields[1] AS BIGINT) AS student_id, CAST(fields[2] AS TIMESTAMP) AS join_ts,
    fields[3] AS country_code, fields[4] AS acquisition_channel, fields[5] AS persona, fields[6] AS first_subject
FROM export_fields
WHERE raw_table = 'raw_students' AND has_shape AND misfit IS NULL
