WITH last_cycles AS (
    SELECT student_id, last(valid_to ORDER BY payment_rk) AS ends FROM student_paid_hours GROUP BY student_id
)
SELECT
    s.*,
    if(ends IS NULL, 'Inactive', if(ends < TIMESTAMP '$as_of', 'Expired', 'Active')) AS student_status,
    ends AS latest_cycle_end_date
FROM stg_students s
LEFT JOIN last_cycles c ON c.student_id = s.student_id
