-- One row per distinct form and input.
WITH texts AS (
    SELECT form_id AS id, true AS is_object, field, regexp_replace(box, '^[\s\v]+|[\s\v]+$', '', 'g') AS text
    FROM (SELECT DISTINCT * FROM intake_forms) UNPIVOT INCLUDE NULLS (
        box FOR field IN (age_years, gender, height, weight, ap_hi, ap_lo, cholesterol, gluc, smoke, alco, active)
    )
)
FROM {numbers}
