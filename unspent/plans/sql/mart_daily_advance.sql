-- Simply the rows that the previous day's mart doesn't hold in this very form.
SELECT
    student_id, payment_rk, date_day, if(date_day = DATE '$as_of', 'insert', 'update') AS change, is_cycle_closed,
    cumulative_hours_used, n_historic_completed_cycles, predicted_breakage, actual_breakage,
    avg_actual_breakage_last_1_cycle
FROM student_breakage_daily
ANTI JOIN previous_mart USING (student_id, payment_rk, date_day, is_cycle_closed, n_historic_completed_cycles)
