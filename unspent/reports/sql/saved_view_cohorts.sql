WITH curves AS (
    SELECT
        view_id, days_elapsed_in_cycle, avg(COLUMNS('^((predicted|actual)_breakage_usd)')) AS "avg_\1",
        count(DISTINCT [student_id, payment_rk]) AS n_cycles
    FROM view_segments v
    JOIN cohort_days d
        ON d.cohort_week = date_trunc('week', v.cohort_week)
        AND segment IS NOT DISTINCT FROM (country_code, persona, acquisition_channel, hours_purchased)
    GROUP BY view_id, days_elapsed_in_cycle
)
SELECT *, max(n_cycles) OVER (PARTITION BY view_id) AS cohort_size FROM curves
