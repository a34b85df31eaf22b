SELECT
    line_id, file_name, line_no, line_text,
    if(has_shape, 'value', 'shape') AS reason, if(has_shape, misfit, NULL) AS bad_column
FROM export_fields
WHERE NOT has_shape OR misfit IS NOT NULL
