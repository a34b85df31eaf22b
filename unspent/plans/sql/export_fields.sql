-- The export's lines taken apart. A comma ends a field if an even number of quotes precedes it.
WITH declared (raw_table, names, kinds) AS (VALUES
    ('raw_students', ['student_id', 'join_ts', 'country_code', 'acquisition_channel', 'persona', 'first_subject'],
        ['id', 'time', 'text', 'text', 'text', 'text']),
    ('raw_payments', ['payment_id', 'student_id', 'payment_ts', 'hours', 'price_per_hour_usd'],
        ['id', 'id', 'time', 'count', 'price']),
    ('raw_lessons', ['lesson_id', 'student_id', 'booking_ts', 'hours_booked'], ['id', 'id', 'time', 'hours'])
),
lines AS (
    SELECT *, string_split(line_text, ',') AS parts
    FROM export_lines
    JOIN declared ON starts_with(file_name, raw_table || '/')
    WHERE line_no <> 1 AND line_text <> ''
),
pieces AS (
    SELECT *, coalesce(sum(length(piece) - length(replace(piece, '"', ''))) OVER earlier, 0) % 2 = 0 AS starts_field
    FROM (SELECT line_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no FROM lines)
    WINDOW earlier AS (PARTITION BY line_id ORDER BY piece_no ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
),
fields AS (
    SELECT line_id, field_no, string_agg(piece, ',' ORDER BY piece_no) AS written
    FROM (SELECT *, count(*) FILTER (starts_field) OVER (PARTITION BY line_id ORDER BY piece_no) AS field_no
        FROM pieces)
    GROUP BY line_id, field_no
),
judged AS (
    SELECT
        *,
        written LIKE '"%"' AS is_quoted,
        NOT contains(if(is_quoted, replace(written[2:-2], '""', ''), written), '"') AS is_well_formed,
        nullif(if(is_quoted, replace(written[2:-2], '""', '"'), written), '') AS field,
        CASE kinds[field_no]
            WHEN 'id' THEN regexp_full_match(field, '-?[0-9]+') AND TRY_CAST(field AS BIGINT) IS NOT NULL
            WHEN 'count' THEN regexp_full_match(field, '-?[0-9]+') AND TRY_CAST(field AS INT) IS NOT NULL
            WHEN 'price' THEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')
                AND abs(TRY_CAST(field AS DECIMAL(30, 4))) < 100000000
            WHEN 'hours' THEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')
                AND abs(TRY_CAST(field AS DECIMAL(30, 2))) < 100000000
            WHEN 'time' THEN regexp_full_match(field, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                AND year(TRY_CAST(field AS TIMESTAMP)) >= 1
            ELSE true
        END AS fits
    FROM lines
    JOIN fields USING (line_id)
)
SELECT
    line_id, file_name, line_no, line_text, raw_table, list(field ORDER BY field_no) AS fields,
    bool_and(is_well_formed) AND count(*) = len(names) AS has_shape,
    names[min(field_no) FILTER (field IS NOT NULL AND fits IS NOT TRUE)] AS misfit
FROM judged
GROUP BY line_id, file_name, line_no, line_text, raw_table, names
