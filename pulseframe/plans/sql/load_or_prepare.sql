WITH records AS {ingest_patient_csv}
SELECT 'raw' AS source, id, cardio, 13 AS feature_count,
       [age_years, gender, height, weight, ap_hi, ap_lo, cholesterol, gluc, smoke, alco, active,
        weight / pow(height / 100, 2), ap_hi - ap_lo] AS features
FROM {plausible}
WHERE list_count([gender, cholesterol, gluc, smoke, alco, active]) = 6
UNION ALL
SELECT 'processed', id, cardio, 17, features FROM {prepare_training_table}
