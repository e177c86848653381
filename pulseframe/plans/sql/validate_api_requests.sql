WITH fields AS {request_fields}
SELECT id AS request_id, error_code IS NULL AS accepted, error_code, error_field FROM {api_errors}
