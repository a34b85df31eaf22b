SELECT * EXCLUDE (last_update_id) RENAME (booked_at AS booking_ts) FROM lesson_merge
