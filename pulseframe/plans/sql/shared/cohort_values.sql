SELECT {'measure': measure, 'cohort': 'all'} AS part, value FROM {measure_values}
UNION ALL
SELECT {'measure': measure, 'cohort': IF(cardio = 1, 'disease', 'healthy')}, value
FROM {measure_values}
WHERE cardio IN (0, 1)
