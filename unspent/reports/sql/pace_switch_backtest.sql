WITH trials AS (
    SELECT
        switch_day, hours_purchased,
        if(days_elapsed_in_cycle < switch_day AND n_historic_completed_cycles > 0,
            historic_avg_hours_per_day, current_cycle_avg_hours_per_day) AS pace,
        abs(greatest(hours_purchased - greatest(pace * $cycle_days, cumulative_hours_used), 0) - actual_breakage)
            AS miss
    FROM (SELECT *, CAST(unnest(generate_series(1, $cycle_days + 1)) AS INT) AS switch_day FROM scored_days)
)
SELECT switch_day, count(*) AS n_rows, avg(miss) AS mean_abs_error, avg(miss / hours_purchased) AS mean_abs_share_error
FROM trials
GROUP BY switch_day
