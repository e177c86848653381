WITH engineered AS {engineered_rows}, ranks AS {label_ranks} SELECT id, cardio, features FROM {indexed}
