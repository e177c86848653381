WITH clean AS {clean_rows}
SELECT id, cardio, s[1] AS scaled_age_years, s[2] AS scaled_gender, s[3] AS scaled_height, s[4] AS scaled_weight,
       s[5] AS scaled_ap_hi, s[6] AS scaled_ap_lo, s[7] AS scaled_cholesterol, s[8] AS scaled_gluc,
       s[9] AS scaled_smoke, s[10] AS scaled_alco, s[11] AS scaled_active, s[12] AS scaled_bmi,
       s[13] AS scaled_pulse_pressure, s[14] AS scaled_bp_category_idx, s[15] AS scaled_age_group_idx,
       s[16] AS scaled_bmi_category_idx, s[17] AS scaled_risk_score
FROM (SELECT id, cardio, scaled_features AS s FROM {processed})
