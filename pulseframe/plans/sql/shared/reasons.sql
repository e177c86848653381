-- The rows of `people`, which have a bmi, with their risk factors in words.
SELECT *, list_filter([
    CASE WHEN ap_hi >= 180 OR ap_lo >= 120 THEN 'pressure crisis'
         WHEN ap_hi >= 140 OR ap_lo >= 90 THEN 'pressure stage 2'
         WHEN ap_hi >= 130 OR ap_lo >= 80 THEN 'pressure stage 1' END,
    CASE WHEN cholesterol >= 3 THEN 'cholesterol very high' WHEN cholesterol = 2 THEN 'cholesterol above normal' END,
    CASE WHEN gluc >= 3 THEN 'glucose very high' WHEN gluc = 2 THEN 'glucose above normal' END,
    CASE WHEN bmi >= 30 THEN printf('obese (BMI %.1f)', bmi)
         WHEN bmi >= 25 THEN printf('overweight (BMI %.1f)', bmi) END,
    CASE WHEN smoke = 1 THEN 'smoking' END,
    CASE WHEN alco = 1 THEN 'alcohol' END,
    CASE WHEN active = 0 THEN 'inactive' END,
    CASE WHEN age_years >= 60 THEN printf('advanced age (%.0f)', floor(age_years))
         WHEN age_years >= 50 THEN printf('middle age (%.0f)', floor(age_years)) END
], lambda reason: reason IS NOT NULL) AS reasons
FROM people
