SELECT
    c.student_id, c.payment_rk,
    if(c.is_cycle_closed, c.hours_used / $cycle_days, NULL) AS final_avg_hours_per_day,
    avg(earlier.hours_used / $cycle_days) AS historic_avg_hours_per_day,
    count(earlier.payment_id) AS n_historic_completed_cycles
FROM cycle_actual_breakage c
LEFT JOIN cycle_actual_breakage earlier
    ON earlier.student_id = c.student_id AND earlier.payment_rk < c.payment_rk AND earlier.is_cycle_closed
GROUP BY ALL
