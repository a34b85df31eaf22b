SELECT *
FROM latest_snapshot
WHERE cycle_end_month = DATE '2026-04-01'
    AND country_code IN ('US', 'ES', 'BR', 'DE')
    AND acquisition_channel IN ('Paid', 'Direct & Brand')
    AND hours_purchased IN (4, 8, 12)
