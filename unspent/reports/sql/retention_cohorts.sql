WITH paid AS (
    SELECT *, CAST(date_trunc('month', min(paid_at) OVER (PARTITION BY student_id)) AS DATE) AS cohort_month
    FROM stg_payments
    WHERE student_id IS NOT NULL AND paid_at < DATE '$as_of' + 1
),
cells AS (
    SELECT
        cohort_month, CAST(date_diff('month', cohort_month, paid_at) AS INT) AS months_since,
        count(DISTINCT student_id) AS n_students, count(*) AS n_payments
    FROM paid
    GROUP BY ALL
)
SELECT c.*, origin.n_students AS cohort_size, c.n_students / origin.n_students AS retention
FROM cells c
JOIN cells origin ON origin.cohort_month = c.cohort_month AND origin.months_since = 0
