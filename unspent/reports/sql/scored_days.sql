-- The mart's rows whose prediction can be compared with an outcome.
SELECT * FROM student_breakage_daily WHERE is_cycle_closed AND hours_purchased > 0
