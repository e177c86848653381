WITH points AS (
    SELECT cardio,
           unnest(['height', 'age_years', 'age_years', 'ap_hi']) AS x_measure,
           unnest([height, age_years, age_years, ap_hi]) AS x,
           unnest(['weight', 'ap_hi', 'ap_lo', 'ap_lo']) AS y_measure,
           unnest([weight, ap_hi, ap_lo, ap_lo]) AS y
    FROM {clean_rows}
    WHERE cardio IN (0, 1)
), spans AS (
    SELECT measure, IF(min(value) = max(value), 0.5, 0) AS margin, min(value) - margin AS low,
           max(value) + margin - low AS width
    FROM {measure_values}
    WHERE cardio IN (0, 1)
    GROUP BY measure
), cells AS (
    SELECT x_measure, y_measure, cardio,
           least(floor((x - a.low) * 30 / a.width), 29)::INT AS x_bin,
           least(floor((y - b.low) * 30 / b.width), 29)::INT AS y_bin,
           a.low + x_bin * a.width / 30 AS x_low, b.low + y_bin * b.width / 30 AS y_low
    FROM points JOIN spans a ON a.measure = x_measure JOIN spans b ON b.measure = y_measure
)
SELECT *, count(*) AS row_count FROM cells GROUP BY ALL
