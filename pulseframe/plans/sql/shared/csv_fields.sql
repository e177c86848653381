-- The unquoted, unpadded fields of the lines that have 13 and are no header.
SELECT file_name, list_transform(
    regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1),
    lambda field: IF(field LIKE '"%"', field[2:-2], trim(field, ' '))
) AS fields
FROM patient_lines
WHERE len(fields) = 13 AND fields[1] <> 'id'
