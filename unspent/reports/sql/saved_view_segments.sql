WITH members AS (
    SELECT
        *,
        unnest(['persona', 'country_code', 'acquisition_channel', 'hours_purchased', 'is_new_student']) AS dimension,
        unnest([persona, country_code, acquisition_channel, CAST(hours_purchased AS INT) || ' hrs',
            if(is_new_student, 'New', 'Renewing')]) AS segment
    FROM viewed_cycles
    WHERE is_cycle_closed
),
figures AS (
    SELECT
        view_id, dimension, segment, count(*) AS n_cycles, avg(actual_breakage_usd) AS avg_breakage_usd,
        sum(actual_breakage_usd) / nullif(sum(hours_purchased * price_per_hour_usd), 0) AS breakage_pct
    FROM members
    WHERE segment IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY view_id, dimension ORDER BY round(avg_breakage_usd, 6) DESC NULLS LAST, segment)
            AS position
FROM figures
