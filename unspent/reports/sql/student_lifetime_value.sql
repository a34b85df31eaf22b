SELECT
    student_id, student_status, count(payment_rk) AS n_cycles,
    coalesce(sum(actual_total_revenue_usd) FILTER (is_cycle_closed), 0) AS earned_revenue_usd,
    coalesce(sum(actual_breakage_usd) FILTER (is_cycle_closed), 0) AS earned_breakage_usd,
    coalesce(sum(predicted_total_revenue_usd) FILTER (NOT is_cycle_closed), 0) AS open_revenue_usd,
    if(earned_revenue_usd > 1e-9, earned_breakage_usd / earned_revenue_usd, NULL) AS breakage_share
FROM dim_student
LEFT JOIN latest_snapshot USING (student_id)
GROUP BY student_id, student_status
