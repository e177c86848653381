SELECT * EXCLUDE (clinic_id) FROM {clean_rows}
