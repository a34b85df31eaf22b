WITH lessons AS (
    SELECT
        lesson_id, student_id, booked_at, n_cycles, CAST(coalesce(hours_booked, 0) AS DECIMAL(10, 2)) AS needed,
        min(payment_rk) AS a, max(payment_rk) AS b, first(hours_purchased ORDER BY payment_rk) AS bought
    FROM lesson_cycle_matches
    GROUP BY ALL
),
rooms AS (
    SELECT
        l.*,
        l.bought - (
            SELECT coalesce(sum(o.needed), 0)
            FROM lessons o
            WHERE o.student_id = l.student_id AND o.a = l.a AND (
                o.n_cycles = 1
                OR o.n_cycles = 2 AND o.b = l.b AND (o.booked_at, o.lesson_id) < (l.booked_at, l.lesson_id))
        ) AS room
    FROM lessons l
    WHERE l.n_cycles = 2
)
SELECT
    lesson_id, student_id, booked_at, needed AS hours_booked, a AS cycle_a_payment_rk, b AS cycle_b_payment_rk,
    CAST(CASE WHEN needed <= 0 OR room <= 0 THEN 0 WHEN room < needed THEN room ELSE needed END AS DECIMAL(18, 4))
        AS hours_from_cycle_a,
    CAST(needed - hours_from_cycle_a AS DECIMAL(18, 4)) AS hours_from_cycle_b
FROM rooms
