SELECT
    held.country_code, held.persona, count(*) AS n_cycles,
    CAST(coalesce(sum(c.actual_breakage_usd), 0) AS DECIMAL(28, 6)) AS actual_breakage_usd,
    count(*) FILTER ([held.country_code, held.persona] IS DISTINCT FROM [today.country_code, today.persona]) AS n_moved
FROM cycle_actual_breakage c
JOIN stg_payments p ON p.payment_id = c.payment_id
JOIN student_history held ON held.student_id = c.student_id
JOIN student_history today ON today.student_id = c.student_id AND today.is_current
WHERE c.is_cycle_closed AND coalesce(held.valid_from <= paid_at, true) AND coalesce(paid_at < held.valid_to, true)
GROUP BY held.country_code, held.persona
