WITH figures AS (
    SELECT measure, count(value) AS n, avg(value) AS mean, median(value) AS median,
           nullif(corr(value, cardio), 'NaN'::DOUBLE) AS cardio_corr, count(*) FILTER (value <> clipped) AS outliers,
           avg(value) FILTER (cardio = 0) AS mean_healthy, avg(value) FILTER (cardio = 1) AS mean_disease
    FROM {measure_names} LEFT JOIN {measure_values} USING (measure)
    GROUP BY measure
)
SELECT measure, n, mean, median, skewness, kurtosis, cardio_corr, outliers, mean_healthy, mean_disease
FROM figures JOIN {distribution_shape} USING (measure)
