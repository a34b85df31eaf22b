WITH months AS (
    SELECT
        breakage_month, sum(ifnull(actual_breakage_usd, predicted_breakage_usd)) AS usd, count(*) AS n,
        sum(hours_purchased) / n AS h, sum(hours_purchased * price_per_hour_usd) / sum(hours_purchased) AS p,
        usd / sum(hours_purchased * price_per_hour_usd) AS u
    FROM latest_snapshot
    JOIN monthly_breakage_trend ON breakage_month = cycle_end_month
    WHERE hours_purchased > 0 AND price_per_hour_usd > 0
    GROUP BY breakage_month
),
effects AS (
    SELECT
        b.breakage_month, b.usd AS breakage_usd, b.usd - a.usd AS change_usd,
        (b.n - a.n) * a.h * a.p * a.u AS volume_effect_usd, b.n * (b.h - a.h) * a.p * a.u AS plan_effect_usd,
        b.n * b.h * (b.p - a.p) * a.u AS price_effect_usd, b.n * b.h * b.p * (b.u - a.u) AS usage_effect_usd
    FROM months b
    LEFT JOIN months a ON a.breakage_month + INTERVAL 1 MONTH = b.breakage_month
)
SELECT breakage_month, CASE WHEN abs(COLUMNS('_usd')) < 1e-6 THEN 0 ELSE COLUMNS('_usd') END FROM effects
