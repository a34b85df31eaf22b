WITH observed AS (
    SELECT DISTINCT ON (student_id, changed_ts) *, [country_code, acquisition_channel, persona, first_subject] AS state
    FROM (SELECT * FROM raw_students UNION ALL BY NAME SELECT * FROM student_updates)
    ORDER BY update_id DESC
),
changes AS (
    SELECT * FROM observed
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY student_id ORDER BY changed_ts NULLS FIRST)
)
SELECT
    student_id, row_number() OVER in_time AS version_no, country_code, acquisition_channel, persona, first_subject,
    changed_ts AS valid_from, lead(changed_ts) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY student_id ORDER BY changed_ts NULLS FIRST)
