WITH checked AS {validate_predictor_inputs}, defaults AS (
    SELECT id AS request_id, coalesce(list(field ORDER BY place) FILTER (defaulted), []) AS defaulted
    FROM {filled_fields}
    GROUP BY id
), inputs AS (FROM checked JOIN defaults USING (request_id) WHERE error_code IS NULL)
SELECT request_id, checked.error_code, checked.error_field, defaulted, has_disease, prediction, risk_level
FROM checked LEFT JOIN {scored} USING (request_id)
