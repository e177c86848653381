SELECT column_name, code, cardio, count(*) AS row_count
FROM {clean_rows} UNPIVOT (code FOR column_name IN (gender, cholesterol, gluc, smoke, alco, active))
WHERE cardio IN (0, 1)
GROUP BY ALL
