SELECT * EXCLUDE (last_update_id) RENAME (joined_at AS join_ts) FROM student_upsert
