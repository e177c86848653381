WITH fields AS {request_fields}, inputs AS (FROM {inputs} JOIN {api_errors} USING (id) WHERE error_code IS NULL)
SELECT id AS request_id, bmi, pulse_pressure, bp_category_idx, age_group_idx, bmi_category_idx,
       lifestyle_score::INT AS lifestyle_score
FROM {served}
