SELECT id, (row_number() OVER (ORDER BY id))::INT AS row_no, age_years, gender, height, weight, ap_hi, ap_lo,
       cholesterol, gluc, weight / pow(height / 100, 2) AS bmi, cardio
FROM {clean_rows}
QUALIFY row_no <= 10
