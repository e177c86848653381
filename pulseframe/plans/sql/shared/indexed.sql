-- The rows of `engineered` that have all 17 features under the label `ranks`.
SELECT engineered.*,
       p.label_index::DOUBLE AS bp_category_idx,
       a.label_index::DOUBLE AS age_group_idx,
       b.label_index::DOUBLE AS bmi_category_idx,
       [age_years, gender, height, weight, ap_hi, ap_lo, cholesterol, gluc, smoke, alco, active,
        bmi, pulse_pressure, bp_category_idx, age_group_idx, bmi_category_idx, risk_score] AS features
FROM engineered
JOIN ranks p ON p.category = 'bp_category' AND p.label = bp_category
JOIN ranks a ON a.category = 'age_group' AND a.label = age_group
JOIN ranks b ON b.category = 'bmi_category' AND b.label = bmi_category
WHERE list_count(features) = 17
