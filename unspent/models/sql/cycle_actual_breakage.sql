WITH used AS (
    SELECT
        student_id, payment_rk, payment_id, cycle_start_date, cycle_end_date, is_cycle_closed,
        s.hours_purchased, s.price_per_hour_usd, max(cumulative_hours_used) AS hours_used
    FROM cycle_day_spine s
    JOIN cycle_daily_usage USING (student_id, payment_rk, date_day)
    JOIN student_paid_hours USING (student_id, payment_rk)
    GROUP BY ALL
)
SELECT
    *,
    CAST(CASE WHEN NOT is_cycle_closed THEN NULL WHEN hours_purchased > hours_used THEN hours_purchased - hours_used
        ELSE 0 END
        AS DECIMAL(18, 4)) AS actual_breakage,
    CAST(CAST(actual_breakage AS DECIMAL(20, 4)) * price_per_hour_usd AS DECIMAL(28, 6)) AS actual_breakage_usd
FROM used
