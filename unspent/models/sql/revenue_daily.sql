WITH priced AS (
    SELECT
        student_id, payment_rk, hours_purchased AS bought, actual_breakage AS unused,
        CAST(price_per_hour_usd AS DOUBLE) AS price, price * $commission_rate AS fee
    FROM cycle_actual_breakage
)
SELECT
    student_id, payment_rk, date_day,
    fee * hours_used_that_day AS commission_usd_that_day, fee * cumulative_hours_used AS cumulative_commission_usd,
    price * predicted_breakage AS predicted_breakage_usd,
    fee * (bought - predicted_breakage) AS predicted_commission_usd,
    predicted_breakage_usd + predicted_commission_usd AS predicted_total_revenue_usd,
    price * unused AS actual_breakage_usd, fee * (bought - unused) AS actual_commission_usd,
    actual_breakage_usd + actual_commission_usd AS actual_total_revenue_usd
FROM cycle_daily_usage
JOIN breakage_prediction USING (student_id, payment_rk, date_day)
JOIN priced USING (student_id, payment_rk)
