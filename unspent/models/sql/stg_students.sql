SELECT * RENAME (join_ts AS joined_at) FROM raw_students
