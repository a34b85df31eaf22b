SELECT
    student_id, payment_rk, country_code,
    row_number() OVER (PARTITION BY country_code ORDER BY round(predicted_breakage_usd, 6) DESC, student_id, payment_rk)
        AS position,
    $cycle_days - days_elapsed_in_cycle AS days_left, predicted_breakage, predicted_breakage_usd
FROM student_breakage_daily
WHERE NOT is_cycle_closed AND date_day = DATE '$as_of' AND predicted_breakage_usd > 0
QUALIFY position <= 20
