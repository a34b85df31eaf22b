SELECT
    student_id, payment_rk, date_day, days_elapsed_in_cycle, cumulative_hours_used, prediction_source,
    predicted_breakage, predicted_breakage_usd
FROM student_breakage_daily
WHERE NOT is_cycle_closed
QUALIFY date_day = max(date_day) OVER (PARTITION BY student_id, payment_rk)
