WITH finite AS (FROM {raw_values} WHERE isfinite(value)), modes AS (
    SELECT column_name, first(value ORDER BY times DESC, value) AS mode_value
    FROM (SELECT column_name, value, count(*) AS times FROM finite GROUP BY ALL)
    GROUP BY column_name
), described AS (
    SELECT column_name, count(*) AS n, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean,
           list(value ORDER BY value) AS sorted, stddev_samp(value) AS std, var_samp(value) AS variance
    FROM finite
    GROUP BY column_name
)
SELECT column_name, coalesce(n, 0) AS n, min_value, max_value, mode_value, mean,
       sorted[(n - 1) // 4 + 1] AS q1, sorted[(n - 1) // 2 + 1] AS median, sorted[(n - 1) * 3 // 4 + 1] AS q3,
       q3 - q1 AS iqr, std, variance
FROM (SELECT column_name FROM (DESCRIBE patients) WHERE column_name NOT IN ('id', 'clinic_id'))
LEFT JOIN described USING (column_name)
LEFT JOIN modes USING (column_name)
