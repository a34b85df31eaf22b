WITH selected AS (
    SELECT view_id, c.*
    FROM view_segments v
    JOIN cycle_kpis c
        ON cycle_end_month = date_trunc('month', month_start)
        AND segment IS NOT DISTINCT FROM (country_code, persona, acquisition_channel, hours_purchased)
)
SELECT
    view_id, count(is_cycle_closed) AS n_cycles,
    count(*) FILTER (is_cycle_closed) AS n_closed, count(*) FILTER (NOT is_cycle_closed) AS n_open,
    coalesce(sum(COLUMNS('_usd')), 0)
FROM dashboard_views
LEFT JOIN selected USING (view_id)
GROUP BY view_id
