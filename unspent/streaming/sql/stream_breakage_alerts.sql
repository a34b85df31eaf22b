WITH days AS (
    SELECT
        *,
        days_elapsed_in_cycle >= $pace_switch_day
            AND 2 * $cycle_days * cumulative_hours_used <= hours_purchased * days_elapsed_in_cycle AS is_at_risk
    FROM cycle_daily_usage
    JOIN student_paid_hours USING (student_id, payment_rk)
    WHERE hours_purchased > 0
)
SELECT
    student_id, payment_rk, min(date_day) FILTER (is_at_risk) AS alert_date,
    arg_min(cumulative_hours_used, date_day) FILTER (is_at_risk) AS hours_used,
    arg_max(is_at_risk, date_day) AS still_at_risk
FROM days
GROUP BY student_id, payment_rk
HAVING bool_or(is_at_risk)
