WITH shares AS (
    SELECT
        m.*,
        CASE m.payment_rk
            WHEN s.cycle_a_payment_rk THEN s.hours_from_cycle_a
            WHEN s.cycle_b_payment_rk THEN s.hours_from_cycle_b
            ELSE coalesce(m.hours_booked, 0)
        END AS share
    FROM lesson_cycle_matches m
    LEFT JOIN overlap_fifo_split s ON s.lesson_id = m.lesson_id
)
SELECT
    lesson_id, student_id, booked_at, CAST(share AS DECIMAL(18, 4)) AS hours_allocated, payment_rk,
    valid_from, valid_to, c.hours_purchased AS total_cycle_hours, price_per_hour_usd,
    CAST(c.hours_purchased - sum(share) OVER (PARTITION BY payment_id ORDER BY booked_at, lesson_id) AS DECIMAL(18, 4))
        AS remaining_cycle_hours
FROM shares
JOIN student_paid_hours c USING (student_id, payment_rk)
WHERE n_cycles = 1 OR n_cycles = 2 AND share > 0
