-- The request fields with defaults in place of absent values.
WITH texts AS (
    SELECT id, is_object, field, text IS NULL AS defaulted, coalesce(text, fallback::VARCHAR) AS text
    FROM {request_fields}
)
FROM {numbers}
