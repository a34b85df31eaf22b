WITH broken AS (
    SELECT 'hours_positive' AS rule, hours_purchased AS value, * FROM student_paid_hours WHERE value <= 0
    UNION ALL BY NAME
    SELECT 'price_positive' AS rule, price_per_hour_usd AS value, * FROM student_paid_hours WHERE value <= 0
    UNION ALL BY NAME
    SELECT 'balance_not_negative' AS rule, remaining_cycle_hours AS value, * FROM lesson_allocations WHERE value < 0
    UNION ALL BY NAME
    SELECT 'prediction_covers_usage' AS rule, predicted_hours_used_by_cycle_end AS value, *
    FROM student_breakage_daily WHERE value <= cumulative_hours_used - 1e-9
    UNION ALL BY NAME
    SELECT 'prediction_within_purchase' AS rule, predicted_hours_used_by_cycle_end AS value, *
    FROM student_breakage_daily WHERE value >= hours_purchased + 1e-9
    UNION ALL BY NAME
    SELECT 'predicted_not_negative' AS rule, predicted_breakage AS value, * FROM student_breakage_daily
    WHERE value <= -1e-9
    UNION ALL BY NAME
    SELECT 'actual_not_negative' AS rule, actual_breakage AS value, * FROM student_breakage_daily WHERE value < 0
)
SELECT rule, student_id, payment_rk, lesson_id, date_day, CAST(value AS DOUBLE) AS value FROM broken
