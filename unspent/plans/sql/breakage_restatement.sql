SELECT
    payment_id, coalesce(a.student_id, b.student_id) AS student_id,
    coalesce(a.cycle_end_date, b.cycle_end_date) AS cycle_end_date,
    b.actual_breakage_usd AS before_usd, a.actual_breakage_usd AS after_usd,
    CAST(coalesce(after_usd, 0) - coalesce(before_usd, 0) AS DECIMAL(28, 6)) AS delta_usd
FROM cycle_actual_breakage b
FULL JOIN corrected_breakage a USING (payment_id)
WHERE before_usd IS DISTINCT FROM after_usd
