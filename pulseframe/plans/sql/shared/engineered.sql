-- The rows of `clean`, clipped and with their derived columns.
SELECT * EXCLUDE (points), CASE WHEN points > 10 THEN 10 ELSE points END::INT AS risk_score
FROM (
    SELECT *,
           weight / pow(height / 100, 2) AS bmi,
           ap_hi - ap_lo AS pulse_pressure,
           CASE WHEN ap_hi < 120 AND ap_lo < 80 THEN 0 WHEN ap_hi < 130 AND ap_lo < 80 THEN 1
                WHEN ap_hi < 140 OR ap_lo < 90 THEN 2 ELSE 3 END AS bp_code,
           ['normal', 'elevated', 'stage_1', 'stage_2'][bp_code + 1] AS bp_category,
           CASE WHEN age_years < 40 THEN 'young' WHEN age_years < 55 THEN 'middle_aged'
                WHEN age_years < 65 THEN 'senior' ELSE 'elderly' END AS age_group,
           CASE WHEN bmi < 18.5 THEN 'underweight' WHEN bmi < 25 THEN 'normal'
                WHEN bmi < 30 THEN 'overweight' ELSE 'obese' END AS bmi_category,
           smoke::BIGINT + alco + 1 - active
               + (age_years >= 40)::INT + (age_years >= 55)::INT + (age_years >= 65)::INT
               + (bmi >= 25)::INT + (bmi >= 30)::INT
               + CASE WHEN ap_hi >= 140 OR ap_lo >= 90 THEN 2 WHEN ap_hi >= 130 OR ap_lo >= 80 THEN 1 ELSE 0 END
               + CASE cholesterol WHEN 3 THEN 2 WHEN 2 THEN 1 ELSE 0 END
               + CASE gluc WHEN 3 THEN 2 WHEN 2 THEN 1 ELSE 0 END AS points
    FROM {clipped}
)
