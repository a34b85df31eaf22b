WITH weeks AS (
    SELECT
        week_start_date, country_code, CAST(sum(hours_used_that_day) AS DECIMAL(18, 4)) AS hours_used,
        round(coalesce(sum(commission_usd_that_day), 0), 9) AS commission_usd
    FROM student_breakage_daily
    GROUP BY ALL
)
SELECT
    w.*, w.week_start_date - 364 AS prior_year_week_start_date, p.commission_usd AS prior_year_commission_usd,
    w.commission_usd / nullif(p.commission_usd, 0) AS commission_ratio
FROM weeks w
LEFT JOIN weeks p ON p.week_start_date = w.week_start_date - 364 AND p.country_code IS NOT DISTINCT FROM w.country_code
