WITH days AS (
    SELECT *, CAST(valid_from AS DATE) + CAST(unnest(range($cycle_days)) AS INT) AS d FROM student_paid_hours
)
SELECT
    payment_id, student_id, payment_rk, min(d) AS cycle_start_date, CAST(count(*) AS INT) AS n_days,
    CAST(count(*) - count(date_day) AS INT) AS n_missing_days
FROM days
LEFT JOIN dim_date ON date_day = d
WHERE student_id IS NOT NULL AND d <= DATE '$as_of'
GROUP BY ALL
HAVING n_missing_days > 0
