WITH verdicts AS (
    SELECT *, CASE
        WHEN coalesce(text, '') = '' THEN 'missing'
        WHEN is_code THEN NULL
        WHEN number IS NULL THEN 'format'
        WHEN number NOT BETWEEN form[1] AND form[2] THEN 'range'
        WHEN field = 'ap_lo' AND systolic <= number THEN 'pressure_order'
        WHEN field = 'weight' AND number / pow(height / 100, 2) NOT BETWEEN 10 AND 60 THEN 'bmi'
    END AS code, list_position(['missing', 'format', 'range', 'pressure_order', 'bmi'], code) AS pass
    FROM (SELECT *, max(number) FILTER (field = 'height') OVER (PARTITION BY id) AS height FROM {form_fields})
)
SELECT id AS form_id, error_code IS NULL AS accepted, error_code, error_field FROM {first_failures}
