SELECT model, if(model = 'student_breakage_daily', 'built', 'reused') AS action, row_count
FROM warehouse_build
WHERE stored_as = 'table'
