SELECT
    view_id, breakage_month, count(*) AS n_cycles, sum(c.total_breakage_usd) AS total_breakage_usd, is_current_month
FROM view_segments
JOIN cycle_kpis c ON segment IS NOT DISTINCT FROM (country_code, persona, acquisition_channel, hours_purchased)
JOIN monthly_breakage_trend ON breakage_month = cycle_end_month
GROUP BY ALL
