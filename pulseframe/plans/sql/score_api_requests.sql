WITH fields AS {request_fields}, errors AS {api_errors},
     inputs AS (FROM {inputs} WHERE id IN (SELECT id FROM errors WHERE error_code IS NULL)),
     responses AS (
         SELECT id, prediction, IF(prediction = 1, 'disease', 'no_disease') AS prediction_label,
                struct_pack(no_disease := 1 - has_disease, has_disease) AS probability, confidence, risk_level,
                printf('%.2f', bmi)::DOUBLE AS bmi, printf('%.2f', pulse_pressure)::DOUBLE AS pulse_pressure,
                lifestyle_score, explanation
         FROM {explained}
     )
SELECT id AS request_id, * EXCLUDE (id) FROM errors LEFT JOIN responses USING (id)
