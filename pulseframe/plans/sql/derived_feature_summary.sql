WITH observed AS (
    SELECT unnest(['bmi', 'pulse_pressure', 'bp_code']) AS part, unnest([bmi, pulse_pressure, bp_code]) AS value
    FROM {engineered_rows}
)
SELECT part AS feature, coalesce(n, 0) AS n, mean, std, min_value, q1, median, q3, max_value
FROM (SELECT unnest(['bmi', 'pulse_pressure', 'bp_code']) AS part) LEFT JOIN {described} USING (part)
