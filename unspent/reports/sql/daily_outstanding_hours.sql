SELECT
    date_day, count(*) AS n_cycles, count(DISTINCT student_id) AS n_students,
    CAST(sum(unused) AS DECIMAL(18, 4)) AS unused_hours,
    CAST(coalesce(sum(unused * price_per_hour_usd), 0) AS DECIMAL(28, 6)) AS unused_usd,
    coalesce(sum(predicted_breakage_usd), 0) AS predicted_breakage_usd
FROM (SELECT *, CAST(greatest(hours_purchased - cumulative_hours_used, 0) AS DECIMAL(20, 4)) AS unused
    FROM student_breakage_daily)
GROUP BY date_day
