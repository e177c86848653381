SELECT category, label, count(*) FILTER (cardio = 0) AS healthy, count(*) FILTER (cardio = 1) AS disease
FROM {engineered_rows} UNPIVOT (label FOR category IN (bp_category, age_group, bmi_category))
WHERE cardio IN (0, 1)
GROUP BY ALL
