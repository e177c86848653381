-- Every measure of every clean row, as recorded and as clipped.
WITH measured AS (
    SELECT cardio,
           unnest(['age_years', 'height', 'weight', 'ap_hi', 'ap_lo']) AS measure,
           unnest([age_years, height, weight, ap_hi, ap_lo]) AS value
    FROM {clean_rows}
), quartiles AS (
    SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM measured GROUP BY ALL
)
SELECT measured.*, least(greatest(value, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) AS clipped
FROM measured JOIN quartiles USING (measure)
