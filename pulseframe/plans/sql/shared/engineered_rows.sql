WITH clean AS {clean_rows} FROM {engineered}
