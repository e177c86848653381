SELECT column_b AS feature, correlation, (row_number() OVER (ORDER BY correlation NULLS LAST, column_b))::INT AS place
FROM {correlation_matrix}
WHERE column_a = 'cardio'
