WITH winners AS (
    SELECT DISTINCT ON (payment_id) *
    FROM (SELECT * FROM raw_payments UNION ALL BY NAME SELECT * FROM payment_updates)
    ORDER BY changed_ts DESC NULLS LAST, update_id DESC
)
SELECT payment_id, student_id, payment_ts, hours, price_per_hour_usd FROM winners WHERE is_deleted IS NOT TRUE
