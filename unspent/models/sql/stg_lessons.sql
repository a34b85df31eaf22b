SELECT DISTINCT * RENAME (booking_ts AS booked_at) FROM raw_lessons
