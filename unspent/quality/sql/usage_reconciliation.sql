WITH entries AS (
    SELECT
        student_id, payment_rk, hours_allocated AS charged, 0 AS reported,
        if(CAST(booked_at AS DATE) = CAST(valid_to AS DATE), hours_allocated, 0) AS at_the_end
    FROM lesson_allocations
    UNION ALL SELECT student_id, payment_rk, 0, hours_used_that_day, 0 FROM cycle_daily_usage
),
cycles AS (
    SELECT
        student_id, payment_rk, sum(charged) AS ledger_hours, sum(reported) AS daily_hours,
        ledger_hours - daily_hours AS dropped_hours, sum(at_the_end) AS last_date_hours,
        dropped_hours - last_date_hours AS other_hours
    FROM entries
    GROUP BY student_id, payment_rk
)
SELECT student_id, payment_rk, CAST(COLUMNS('_hours') AS DECIMAL(18, 4)) FROM cycles WHERE dropped_hours <> 0
