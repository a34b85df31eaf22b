WITH sizes (dataset, row_count) AS (
    SELECT 'filter_options', count(*) FROM filter_options
    UNION ALL SELECT 'available_months', count(*) FROM available_months
    UNION ALL SELECT 'cohort_weeks', count(*) FROM cohort_weeks
    UNION ALL SELECT 'latest_snapshot', count(*) FROM latest_snapshot
    UNION ALL SELECT 'overview_kpis', count(*) FROM overview_kpis
    UNION ALL SELECT 'overview_benchmarks', count(*) FROM overview_benchmarks
    UNION ALL SELECT 'monthly_breakage_trend', count(*) FROM monthly_breakage_trend
    UNION ALL SELECT 'cohort_evolution', count(*) FROM cohort_evolution
    UNION ALL SELECT 'segment_breakdown', count(*) FROM segment_breakdown
)
SELECT *, (SELECT max(date_day) FROM student_breakage_daily) AS as_of_date FROM sizes
