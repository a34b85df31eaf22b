SELECT
    CAST(len([band FOR band IN generate_series(1, 10) IF band * hours_purchased <= 10 * actual_breakage]) AS INT)
        AS breakage_band,
    count(*) AS n_cycles, count(*) FILTER (is_renewed) AS n_renewed,
    count(*) FILTER (is_renewed AND next_hours > hours_purchased) AS n_upgraded,
    count(*) FILTER (is_renewed AND next_hours < hours_purchased) AS n_downgraded,
    n_renewed / n_cycles AS renewal_rate
FROM cycle_renewals
GROUP BY breakage_band
