WITH fields AS {form_fields}, outcomes AS (
    SELECT id, CASE WHEN NOT form.accepted THEN 'rejected_by_form'
                    WHEN api.error_code IS NOT NULL THEN 'rejected_by_api'
                    ELSE 'scored' END AS status,
           coalesce(form.error_code, api.error_code) AS error_code,
           coalesce(form.error_field, api.error_field) AS error_field
    FROM {validate_intake_forms} AS form JOIN {api_errors} AS api ON form_id = id
), inputs AS (FROM {inputs} WHERE id IN (SELECT id FROM outcomes WHERE status = 'scored'))
SELECT id AS form_id, status, error_code, error_field, has_disease, prediction, confidence, risk_level
FROM outcomes LEFT JOIN {scored} USING (id)
