SELECT
    payment_id, student_id, paid_at AS valid_from, paid_at + to_days($cycle_days) AS valid_to,
    hours_purchased, price_per_hour_usd,
    CAST(CAST(hours_purchased AS DECIMAL(20, 2)) * price_per_hour_usd AS DECIMAL(18, 4)) AS payment_amount_usd,
    count(*) OVER (PARTITION BY student_id ORDER BY paid_at NULLS LAST, payment_id) AS payment_rk
FROM stg_payments
