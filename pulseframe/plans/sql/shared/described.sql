-- Summary statistics of the `value` column of `observed`, for each `part`.
SELECT part, count(*) AS n, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean,
       stddev_samp(value) AS std,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       IF(q3 = q1, 2 * sqrt(n), least((max_value - min_value) * pow(n, 1 / 3) / (2 * (q3 - q1)), 2 * sqrt(n))) AS fine,
       IF(min_value = max_value, 1, ceil(greatest(log2(n) + 1, fine)))::INT AS automatic_bins
FROM observed
GROUP BY part
