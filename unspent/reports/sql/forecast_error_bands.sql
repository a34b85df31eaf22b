WITH residuals AS (
    SELECT days_elapsed_in_cycle, list_sort(list((actual_breakage - predicted_breakage) / hours_purchased)) AS ascending
    FROM scored_days
    GROUP BY days_elapsed_in_cycle
),
bounds AS (
    SELECT
        *, coalesce(len(ascending), 0) AS n,
        predicted_breakage + hours_purchased * ascending[(n + 9) // 10] AS low,
        predicted_breakage + hours_purchased * ascending[(9 * n + 9) // 10] AS high
    FROM (
        SELECT * FROM student_breakage_daily WHERE NOT is_cycle_closed AND hours_purchased > 0
        QUALIFY date_day = max(date_day) OVER (PARTITION BY student_id, payment_rk)
    )
    LEFT JOIN residuals USING (days_elapsed_in_cycle)
)
SELECT
    student_id, payment_rk, days_elapsed_in_cycle, predicted_breakage,
    CASE WHEN low < 1e-9 THEN 0 WHEN low > hours_purchased THEN hours_purchased ELSE low END AS low_hours,
    CASE WHEN high < 1e-9 THEN 0 WHEN high > hours_purchased THEN hours_purchased ELSE high END AS high_hours,
    n AS n_residuals
FROM bounds
