SELECT id, bmi, pulse_pressure, bp_code, bp_category, age_group, bmi_category FROM {engineered_rows}
