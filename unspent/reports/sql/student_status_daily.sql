WITH members AS (
    SELECT date_day, s.student_id, max(valid_to) FILTER (valid_from <= date_day) AS ends
    FROM dim_date
    LEFT JOIN stg_students s ON coalesce(joined_at, TIMESTAMP '$calendar_start') <= date_day
    LEFT JOIN student_paid_hours c ON c.student_id = s.student_id
    WHERE date_day <= DATE '$as_of'
    GROUP BY date_day, s.student_id
)
SELECT
    date_day, count(student_id) FILTER (ends IS NULL) AS n_inactive,
    count(*) FILTER (ends >= date_day) AS n_active, count(*) FILTER (ends < date_day) AS n_expired
FROM members
GROUP BY date_day
