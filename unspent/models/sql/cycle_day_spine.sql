WITH days AS (
    SELECT *, CAST(valid_from AS DATE) AS starts, CAST(unnest(generate_series(1, $cycle_days)) AS INT) AS day_no
    FROM student_paid_hours
    WHERE student_id IS NOT NULL
)
SELECT
    student_id, payment_rk, date_day, week_start_date, week_end_date, month_start_date, month_end_date,
    day_no AS days_elapsed_in_cycle, $cycle_days AS total_cycle_days,
    starts AS cycle_start_date, starts + $cycle_days AS cycle_end_date,
    valid_to <= TIMESTAMP '$as_of' AS is_cycle_closed, hours_purchased, price_per_hour_usd
FROM days
JOIN dim_date ON date_day = starts + (day_no - 1)
WHERE date_day <= DATE '$as_of'
