WITH engineered AS {engineered_rows} FROM {label_ranks}
