WITH observed AS (
    SELECT struct_pack(measure, cardio) AS part, clipped AS value FROM {measure_values} WHERE cardio IN (0, 1)
), grid AS (
    SELECT *, std * pow(n, -0.2) AS h, min_value - 2 * h + (max_value - min_value + 4 * h) * point_no / 99 AS x
    FROM (SELECT *, unnest(range(100))::INT AS point_no FROM {described} WHERE min_value < max_value)
)
SELECT part.measure, part.cardio, point_no, x,
       avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density, q1, median, q3
FROM grid JOIN observed USING (part)
GROUP BY ALL
