-- The rows of `inputs` with the features of the scoring service.
SELECT *,
       weight / pow(height / 100, 2) AS bmi,
       ap_hi::DOUBLE - ap_lo AS pulse_pressure,
       CASE WHEN ap_hi < 120 AND ap_lo < 80 THEN 0 WHEN ap_hi < 130 AND ap_lo < 80 THEN 1
            WHEN ap_hi < 140 OR ap_lo < 90 THEN 2 WHEN ap_hi < 180 OR ap_lo < 120 THEN 3 ELSE 4 END AS bp_category_idx,
       (age_years >= 40)::INT + (age_years >= 50)::INT + (age_years >= 60)::INT AS age_group_idx,
       (bmi >= 18.5)::INT + (bmi >= 25)::INT + (bmi >= 30)::INT AS bmi_category_idx,
       2 * (cholesterol::DOUBLE - 1) + 2 * (gluc::DOUBLE - 1) + 3 * smoke::DOUBLE + alco + 2 * (1 - active::DOUBLE)
           AS lifestyle_score,
       [age_years, gender, height, weight, ap_hi, ap_lo, cholesterol, gluc, smoke, alco, active,
        bmi, pulse_pressure, bp_category_idx, age_group_idx, bmi_category_idx, lifestyle_score] AS served
FROM inputs
