WITH cycles AS (
    SELECT *, CAST(price_per_hour_usd AS DECIMAL(20, 4)) AS price
    FROM cycle_actual_breakage
    WHERE hours_purchased IS NOT NULL AND price_per_hour_usd IS NOT NULL
),
days AS (SELECT * FROM cycles JOIN cycle_daily_usage USING (student_id, payment_rk)),
entries AS (
    SELECT cycle_start_date AS booked_on, hours_purchased * price AS sold, 0 AS used, 0 AS expired FROM cycles
    UNION ALL SELECT date_day, 0, hours_used_that_day * price, 0 FROM days
    UNION ALL SELECT cycle_end_date, 0, 0, hours_purchased * price FROM cycles WHERE is_cycle_closed
    UNION ALL SELECT cycle_end_date, 0, 0, -hours_used_that_day * price FROM days WHERE is_cycle_closed
),
months AS (
    SELECT
        CAST(date_trunc('month', booked_on) AS DATE) AS month_start,
        coalesce(sum(sum(sold - used - expired))
            OVER (ORDER BY month_start ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW), 0)
            AS opening_usd,
        sum(sold) AS sold_usd, sum(used) AS used_usd, sum(expired) AS expired_usd,
        opening_usd + sold_usd - used_usd - expired_usd AS closing_usd
    FROM entries
    GROUP BY month_start
)
SELECT month_start, CAST(COLUMNS('_usd') AS DECIMAL(28, 6)) FROM months
