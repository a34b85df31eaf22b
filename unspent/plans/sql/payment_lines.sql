SELECT
    line_id, CAST(fields[1] AS BIGINT) AS payment_id, CAST(fields[2] AS BIGINT) AS student_id,
    CAST(fields[3] AS TIMESTAMP) AS payment_ts, CAST(fields[4] AS INT) AS hours,
    CAST(fields[5] AS DECIMAL(12, 4)) AS price_per_hour_usd
FROM export_fields
WHERE raw_table = 'raw_payments' AND has_shape AND misfit IS NULL
