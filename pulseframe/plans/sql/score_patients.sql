WITH filled AS (
    SELECT DISTINCT id, coalesce(age / 365, 50) AS age_years, coalesce(gender, 1) AS gender,
           coalesce(height, 165) AS height, IF(NOT isnan(weight), weight, 70) AS weight, coalesce(ap_hi, 120) AS ap_hi,
           coalesce(ap_lo, 80) AS ap_lo, coalesce(cholesterol, 1) AS cholesterol, coalesce(gluc, 1) AS gluc,
           coalesce(smoke, 0) AS smoke, coalesce(alco, 0) AS alco, coalesce(active, 1) AS active
    FROM patients
), checked AS (
    SELECT *, CASE
        WHEN age_years NOT BETWEEN 0 AND 120 THEN ['range', 'age_years']
        WHEN gender NOT IN (1, 2) THEN ['range', 'gender']
        WHEN height NOT BETWEEN 50 AND 300 THEN ['range', 'height']
        WHEN weight NOT BETWEEN 20 AND 300 THEN ['range', 'weight']
        WHEN ap_hi NOT BETWEEN 50 AND 300 THEN ['range', 'ap_hi']
        WHEN ap_lo NOT BETWEEN 30 AND 200 THEN ['range', 'ap_lo']
        WHEN ap_hi <= ap_lo THEN ['pressure_order', 'ap_lo']
        WHEN cholesterol NOT IN (1, 2, 3) THEN ['range', 'cholesterol']
        WHEN gluc NOT IN (1, 2, 3) THEN ['range', 'gluc']
        WHEN smoke NOT IN (0, 1) THEN ['range', 'smoke']
        WHEN alco NOT IN (0, 1) THEN ['range', 'alco']
        WHEN active NOT IN (0, 1) THEN ['range', 'active']
    END AS error
    FROM filled
), inputs AS (SELECT * EXCLUDE (error) FROM checked WHERE error IS NULL)
SELECT id, error[1] AS error_code, error[2] AS error_field, has_disease, prediction, risk_level
FROM checked LEFT JOIN {scored} USING (id)
