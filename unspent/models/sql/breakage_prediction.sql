SELECT
    student_id, payment_rk, date_day,
    cumulative_hours_used / days_elapsed_in_cycle AS current_cycle_avg_hours_per_day,
    if(days_elapsed_in_cycle >= $pace_switch_day OR n_historic_completed_cycles = 0,
        current_cycle_avg_hours_per_day, historic_avg_hours_per_day) AS effective_avg_hours_per_day,
    if(days_elapsed_in_cycle >= $pace_switch_day, 'current_cycle_pace', 'historic_cycle_average') AS prediction_source,
    list_min([list_max([effective_avg_hours_per_day * $cycle_days, cumulative_hours_used]), hours_purchased])
        AS predicted_hours_used_by_cycle_end,
    if(hours_purchased - predicted_hours_used_by_cycle_end < 1e-9, 0,
        hours_purchased - predicted_hours_used_by_cycle_end)
        AS predicted_breakage
FROM cycle_daily_usage
JOIN historic_pace USING (student_id, payment_rk)
JOIN student_paid_hours USING (student_id, payment_rk)
