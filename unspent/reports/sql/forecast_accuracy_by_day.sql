WITH errors AS (
    SELECT *, predicted_breakage - actual_breakage AS miss, if(abs(miss) < 1e-9, 0, miss) AS e FROM scored_days
)
SELECT
    days_elapsed_in_cycle, n_historic_completed_cycles > 0 AS has_history, count(*) AS n_cycles,
    avg(e) AS mean_error, avg(abs(e)) AS mean_abs_error, sqrt(avg(e * e)) AS rms_error
FROM errors
GROUP BY ALL
