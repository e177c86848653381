WITH deviations AS (
    SELECT measure, value - avg(value) OVER (PARTITION BY measure) AS d FROM {measure_values}
), moments AS (
    SELECT measure, avg(d ^ 3) / avg(d ^ 2) ^ 1.5 AS skewness, avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3 AS kurtosis
    FROM deviations
    GROUP BY measure
    HAVING min(d) < max(d)
), classified AS (
    SELECT *,
           CASE WHEN abs(skewness) < 0.5 THEN 'near_normal' WHEN skewness > 0 THEN 'right_skewed'
                ELSE 'left_skewed' END AS skew_type,
           CASE WHEN abs(kurtosis) < 0.5 THEN 'mesokurtic' WHEN kurtosis > 0 THEN 'leptokurtic'
                ELSE 'platykurtic' END AS kurtosis_type,
           CASE WHEN abs(skewness) < 0.5 THEN 'low' WHEN abs(skewness) < 1 THEN 'moderate'
                ELSE 'high' END AS skew_severity,
           CASE WHEN abs(kurtosis) < 0.5 THEN 'low' WHEN abs(kurtosis) < 1 THEN 'moderate'
                ELSE 'high' END AS kurtosis_severity,
           abs(skewness) > 1 AS needs_transform
    FROM moments
)
FROM {measure_names} LEFT JOIN classified USING (measure)
