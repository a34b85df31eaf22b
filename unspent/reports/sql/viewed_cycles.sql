-- Each saved view with the cycles that its month and lists select.
SELECT view_id, c.*
FROM view_segments v
JOIN latest_snapshot c
    ON cycle_end_month = date_trunc('month', month_start)
    AND segment IS NOT DISTINCT FROM (country_code, persona, acquisition_channel, hours_purchased)
