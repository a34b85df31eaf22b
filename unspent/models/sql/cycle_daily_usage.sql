SELECT
    s.student_id, s.payment_rk, date_day, days_elapsed_in_cycle,
    CAST(coalesce(sum(hours_allocated) FILTER (CAST(booked_at AS DATE) = date_day), 0) AS DECIMAL(18, 4))
        AS hours_used_that_day,
    CAST(coalesce(sum(hours_allocated) FILTER (CAST(booked_at AS DATE) BETWEEN DATE '$calendar_start' AND date_day), 0)
        AS DECIMAL(18, 4)) AS cumulative_hours_used
FROM cycle_day_spine s
LEFT JOIN lesson_allocations a ON a.student_id = s.student_id AND a.payment_rk = s.payment_rk
GROUP BY s.student_id, s.payment_rk, date_day, days_elapsed_in_cycle
