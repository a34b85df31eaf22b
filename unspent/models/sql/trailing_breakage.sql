WITH numbered AS (
    SELECT *, rank() OVER (PARTITION BY student_id ORDER BY payment_rk) AS place FROM cycle_actual_breakage
),
complete AS (
    SELECT c.payment_id, n, avg(p.actual_breakage) AS hours, avg(p.actual_breakage_usd) AS usd
    FROM (SELECT *, unnest([1, 3, 6]) AS n FROM numbered) c
    JOIN numbered p ON p.student_id = c.student_id AND c.place - p.place BETWEEN 1 AND n
    GROUP BY c.payment_id, n
    HAVING count(*) FILTER (p.is_cycle_closed) = n
)
SELECT
    student_id, payment_rk,
    max(hours) FILTER (n = 1) AS avg_actual_breakage_last_1_cycle,
    max(usd) FILTER (n = 1) AS avg_actual_breakage_usd_last_1_cycle,
    max(hours) FILTER (n = 3) AS avg_actual_breakage_last_3_cycles,
    max(usd) FILTER (n = 3) AS avg_actual_breakage_usd_last_3_cycles,
    max(hours) FILTER (n = 6) AS avg_actual_breakage_last_6_cycles,
    max(usd) FILTER (n = 6) AS avg_actual_breakage_usd_last_6_cycles
FROM numbered
LEFT JOIN complete USING (payment_id)
GROUP BY student_id, payment_rk
