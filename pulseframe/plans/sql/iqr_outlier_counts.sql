WITH observed AS (SELECT measure AS part, value FROM {measure_values})
SELECT measure, q1, q3, lower_fence, upper_fence, coalesce(fliers_low + fliers_high, 0) AS outliers,
       100 * outliers / n AS percent
FROM {measure_names} LEFT JOIN {boxes} ON measure = part
