SELECT id, cardio, risk_score FROM {engineered_rows}
