WITH fields AS {request_fields}, gaps AS (
    SELECT id, is_object,
           coalesce(list(field ORDER BY place) FILTER (coalesce(text, '') = ''), []) AS absent,
           coalesce(list(field ORDER BY place) FILTER (text <> '' AND number IS NULL), []) AS unreadable
    FROM fields
    GROUP BY id, is_object
)
SELECT id AS request_id, is_object, inputs.* EXCLUDE (id),
       IF(is_object, absent, NULL) AS missing_fields, IF(is_object, unreadable, NULL) AS unreadable_fields
FROM gaps JOIN {inputs} AS inputs USING (id)
