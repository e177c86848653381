WITH observed AS (SELECT measure AS part, value FROM {measure_values}), grid AS (
    SELECT part, point_no, min_value + (max_value - min_value) * point_no / 199 AS x, std * pow(n, -0.2) AS h,
           n * (max_value - min_value) / automatic_bins AS area
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM {described} WHERE min_value < max_value)
)
SELECT part AS measure, point_no, x, avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density,
       density * area AS scaled_count
FROM grid JOIN observed USING (part)
GROUP BY part, point_no, x, area
