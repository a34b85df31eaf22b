SELECT DISTINCT
    payment_id, student_id, payment_ts AS paid_at, CAST(hours AS DECIMAL(10, 2)) AS hours_purchased, price_per_hour_usd
FROM raw_payments
