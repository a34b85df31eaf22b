-- Periods are found by grouping a padded run of days, and the prior year by looking its day up.
WITH days AS (
    SELECT CAST(moment AS DATE) AS d
    FROM generate_series(DATE '$calendar_start' - 800, DATE '$calendar_end' + 400, INTERVAL 1 DAY) AS series(moment)
),
periods AS (
    SELECT
        d,
        min(d) OVER us_week AS week_first, max(d) OVER us_week AS week_last,
        min(d) OVER iso_week AS iso_first, max(d) OVER iso_week AS iso_last,
        min(d) OVER in_month AS month_first, max(d) OVER in_month AS month_last,
        min(d) OVER in_quarter AS quarter_first, max(d) OVER in_quarter AS quarter_last,
        min(d) OVER in_year AS year_first, max(d) OVER in_year AS year_last,
        CAST(ceil(dayofyear(d) / 7) AS INT) AS week_no,
        CAST(week(d) AS INT) AS iso_no
    FROM days
    WINDOW us_week AS (PARTITION BY yearweek(d + 1)), iso_week AS (PARTITION BY yearweek(d)),
        in_month AS (PARTITION BY year(d), month(d)), in_quarter AS (PARTITION BY year(d), quarter(d)),
        in_year AS (PARTITION BY year(d))
)
SELECT
    p.d AS date_day, p.d - 1 AS prior_date_day, p.d + 1 AS next_date_day,
    by_date.d AS prior_year_date_day, by_weekday.d AS prior_year_over_year_date_day,
    CAST(isodow(p.d) AS INT) AS day_of_week, dayname(p.d) AS day_of_week_name,
    left(dayname(p.d), 3) AS day_of_week_name_short,
    CAST(day(p.d) AS DOUBLE) AS day_of_month, CAST(dayofyear(p.d) AS DOUBLE) AS day_of_year,
    p.week_first AS week_start_date, p.week_last AS week_end_date,
    by_weekday.week_first AS prior_year_week_start_date, by_weekday.week_last AS prior_year_week_end_date,
    p.week_no AS week_of_year, p.iso_first AS iso_week_start_date, p.iso_last AS iso_week_end_date,
    by_weekday.iso_first AS prior_year_iso_week_start_date, by_weekday.iso_last AS prior_year_iso_week_end_date,
    p.iso_no AS iso_week_of_year, by_weekday.week_no AS prior_year_week_of_year,
    by_weekday.iso_no AS prior_year_iso_week_of_year,
    CAST(month(p.d) AS INT) AS month_of_year, monthname(p.d) AS month_name, left(monthname(p.d), 3) AS month_name_short,
    p.month_first AS month_start_date, p.month_last AS month_end_date,
    by_date.month_first AS prior_year_month_start_date, by_date.month_last AS prior_year_month_end_date,
    CAST(quarter(p.d) AS INT) AS quarter_of_year, p.quarter_first AS quarter_start_date,
    p.quarter_last AS quarter_end_date,
    CAST(year(p.d) AS INT) AS year_number, p.year_first AS year_start_date, p.year_last AS year_end_date
FROM periods p
JOIN periods by_date ON by_date.d = CAST(p.d - INTERVAL 1 YEAR AS DATE)
JOIN periods by_weekday ON by_weekday.d = p.d - 364
WHERE p.d BETWEEN DATE '$calendar_start' AND DATE '$calendar_end'
