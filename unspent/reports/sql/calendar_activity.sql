SELECT
    *,
    (SELECT count(*) FROM stg_payments WHERE CAST(paid_at AS DATE) = date_day) AS n_payments,
    (SELECT CAST(coalesce(sum(hours_purchased), 0) AS DECIMAL(18, 4)) FROM stg_payments
        WHERE CAST(paid_at AS DATE) = date_day)
        AS hours_sold,
    (SELECT count(*) FROM stg_lessons WHERE CAST(booked_at AS DATE) = date_day) AS n_lessons,
    (SELECT CAST(coalesce(sum(l.hours_booked), 0) AS DECIMAL(18, 4)) FROM stg_lessons l
        WHERE CAST(booked_at AS DATE) = date_day)
        AS hours_booked
FROM dim_date
WHERE date_day <= DATE '$as_of'
