WITH fields AS {filled_fields}, verdicts AS (
    SELECT *, 1 AS pass, CASE
        WHEN NOT is_object THEN 'body'
        WHEN number IS NULL THEN 'format'
        WHEN number NOT BETWEEN predictor[1] AND predictor[2] OR is_code AND number <> floor(number) THEN 'range'
        WHEN field = 'ap_lo' AND systolic <= number THEN 'pressure_order'
    END AS code
    FROM fields
)
SELECT errors.id AS request_id, error_code, error_field, inputs.* EXCLUDE (id)
FROM {first_failures} AS errors LEFT JOIN {inputs} AS inputs ON IF(error_code IS NULL, errors.id, NULL) = inputs.id
