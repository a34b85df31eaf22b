-- Each saved view with the combinations of the four filtered columns that it lets through.
SELECT view_id, month_start, cohort_week, (country_code, persona, acquisition_channel, hours_purchased) AS segment
FROM dashboard_views
JOIN (SELECT DISTINCT country_code, persona, acquisition_channel, hours_purchased FROM latest_snapshot)
    ON if(len(countries) > 0, list_contains(countries, country_code), true)
    AND if(len(personas) > 0, list_contains(personas, persona), true)
    AND if(len(channels) > 0, list_contains(channels, acquisition_channel), true)
    AND if(len(plan_sizes) > 0, list_contains(plan_sizes, CAST(hours_purchased AS DOUBLE)), true)
