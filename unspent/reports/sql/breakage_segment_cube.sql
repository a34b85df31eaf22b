SELECT
    cycle_end_month, CAST(grouping(country_code, persona, acquisition_channel, hours_purchased) AS INT) AS rolled_up,
    country_code, persona, acquisition_channel, hours_purchased, count(*) AS n_cycles,
    count(*) FILTER (is_cycle_closed) AS n_closed, count(*) FILTER (NOT is_cycle_closed) AS n_open,
    coalesce(sum(COLUMNS('_usd')), 0)
FROM cycle_kpis
GROUP BY cycle_end_month, CUBE (country_code, persona, acquisition_channel, hours_purchased)
