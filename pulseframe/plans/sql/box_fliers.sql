WITH observed AS {cohort_values}
SELECT part.measure, part.cohort, IF(value < lower_fence, 'low', 'high') AS side, value, count(*) AS row_count
FROM observed JOIN {described} USING (part)
WHERE value NOT BETWEEN lower_fence AND upper_fence
GROUP BY ALL
