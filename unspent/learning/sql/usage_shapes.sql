SELECT
    student_id, payment_rk,
    sum(hours_used_that_day) FILTER (days_elapsed_in_cycle BETWEEN 1 AND 7) / hours_used AS week_1_share,
    sum(hours_used_that_day) FILTER (days_elapsed_in_cycle BETWEEN 8 AND 14) / hours_used AS week_2_share,
    sum(hours_used_that_day) FILTER (days_elapsed_in_cycle BETWEEN 15 AND 21) / hours_used AS week_3_share,
    sum(hours_used_that_day) FILTER (days_elapsed_in_cycle BETWEEN 22 AND 28) / hours_used AS week_4_share
FROM cycle_daily_usage
JOIN cycle_actual_breakage USING (student_id, payment_rk)
WHERE is_cycle_closed AND hours_used > 0
GROUP BY student_id, payment_rk, hours_used
HAVING count(*) = 28 AND min(hours_used_that_day) >= 0
