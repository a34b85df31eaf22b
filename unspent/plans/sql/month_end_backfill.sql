WITH month_ends AS (
    SELECT date_day AS as_of_date FROM dim_date
    WHERE date_day = month_end_date AND date_day BETWEEN DATE '2025-03-01' AND DATE '$as_of'
),
seen AS (
    SELECT
        as_of_date, student_id, payment_rk, hours_purchased, CAST(price_per_hour_usd AS DOUBLE) AS price,
        valid_to <= as_of_date AS is_closed, max(days_elapsed_in_cycle) AS day_no,
        arg_max(cumulative_hours_used, date_day) AS used, max(cumulative_hours_used) AS most_used
    FROM cycle_daily_usage
    JOIN student_paid_hours USING (student_id, payment_rk)
    JOIN stg_students USING (student_id)
    JOIN month_ends ON date_day <= as_of_date
    GROUP BY ALL
),
paced AS (
    SELECT
        *,
        avg(most_used / $cycle_days) FILTER (is_closed) OVER (PARTITION BY as_of_date, student_id ORDER BY payment_rk)
            AS past,
        if(day_no < $pace_switch_day AND past IS NOT NULL, past, used / day_no) AS pace
    FROM seen
)
SELECT
    as_of_date, count(*) FILTER (is_closed) AS n_closed, count(*) FILTER (NOT is_closed) AS n_open,
    coalesce(sum(price * greatest(hours_purchased - most_used, 0)) FILTER (is_closed), 0) AS actual_breakage_usd,
    coalesce(sum(price * greatest(hours_purchased - greatest(pace * $cycle_days, used), 0)) FILTER (NOT is_closed), 0)
        AS estimated_breakage_usd
FROM month_ends
LEFT JOIN paced USING (as_of_date)
GROUP BY as_of_date
