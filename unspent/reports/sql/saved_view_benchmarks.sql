SELECT
    view_id,
    avg(predicted_breakage_usd) FILTER (is_current_month AND NOT is_cycle_closed) AS open_estimate_usd,
    avg(avg_actual_breakage_usd_last_1_cycle) AS last_1_usd,
    avg(avg_actual_breakage_usd_last_3_cycles) AS last_3_usd,
    avg(avg_actual_breakage_usd_last_6_cycles) AS last_6_usd
FROM dashboard_views
LEFT JOIN viewed_cycles USING (view_id)
LEFT JOIN available_months m ON m.month_start = cycle_end_month
GROUP BY view_id
