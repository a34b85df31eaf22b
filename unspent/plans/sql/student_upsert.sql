SELECT DISTINCT ON (student_id)
    student_id, join_ts AS joined_at, country_code, acquisition_channel, persona, first_subject,
    update_id AS last_update_id
FROM (SELECT * FROM raw_students UNION ALL BY NAME SELECT * FROM student_updates)
ORDER BY changed_ts DESC NULLS LAST, update_id DESC
