-- The mart's rows with the Monday of the week in which their cycle starts.
SELECT *, cycle_start_date - CAST(isodow(cycle_start_date) - 1 AS INT) AS cohort_week FROM student_breakage_daily
