SELECT bp_code, cardio, count(*) AS row_count FROM {engineered_rows} WHERE cardio IN (0, 1) GROUP BY ALL
