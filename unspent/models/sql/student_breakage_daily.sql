SELECT
    spine.*, hours_used_that_day, cumulative_hours_used, current_cycle_avg_hours_per_day,
    historic_avg_hours_per_day, n_historic_completed_cycles, prediction_source,
    predicted_hours_used_by_cycle_end, predicted_breakage, actual_breakage,
    student.* EXCLUDE (student_id, joined_at),
    revenue.* EXCLUDE (student_id, payment_rk, date_day),
    benchmark.* EXCLUDE (student_id, payment_rk)
FROM cycle_day_spine spine
JOIN cycle_daily_usage USING (student_id, payment_rk, date_day)
JOIN breakage_prediction USING (student_id, payment_rk, date_day)
JOIN revenue_daily revenue USING (student_id, payment_rk, date_day)
JOIN historic_pace USING (student_id, payment_rk)
JOIN cycle_actual_breakage USING (student_id, payment_rk)
JOIN trailing_breakage benchmark USING (student_id, payment_rk)
JOIN stg_students student USING (student_id)
