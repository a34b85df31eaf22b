-- What each cycle adds to the headline dollars.
SELECT
    cycle_end_month, country_code, persona, acquisition_channel, hours_purchased, is_cycle_closed,
    actual_breakage_usd, 0 AS estimated_breakage_usd, actual_breakage_usd AS total_breakage_usd,
    actual_commission_usd AS total_commission_usd, actual_total_revenue_usd AS total_revenue_usd
FROM latest_snapshot
WHERE is_cycle_closed
UNION ALL
SELECT
    cycle_end_month, country_code, persona, acquisition_channel, hours_purchased, is_cycle_closed,
    0, predicted_breakage_usd, predicted_breakage_usd, predicted_commission_usd, predicted_total_revenue_usd
FROM latest_snapshot
WHERE NOT is_cycle_closed
