WITH reached AS (
    SELECT acquisition_channel, n_payments, has_ended, unnest(generate_series(1, n_payments)) AS payment_no
    FROM subscription_spells
    JOIN stg_students USING (student_id)
    WHERE spell_no = 1
),
risks AS (
    SELECT acquisition_channel, payment_no, count(*) AS n_at_risk, count(*) FILTER (payment_no = n_payments) AS n_ended
    FROM reached
    WHERE has_ended OR payment_no < n_payments
    GROUP BY acquisition_channel, payment_no
)
SELECT *, product(1 - n_ended / n_at_risk) OVER (PARTITION BY acquisition_channel ORDER BY payment_no) AS survival
FROM risks
