WITH staged AS (
    SELECT 'raw' AS stage, COLUMNS(*)::DOUBLE FROM patients
    UNION ALL BY NAME
    SELECT 'plausible' AS stage, COLUMNS(*)::DOUBLE FROM {plausible_rows}
), cells AS (
    SELECT *, 1 AS cell
    FROM staged UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (stage))))
)
SELECT stage, column_name, count(cell) - count(value) AS null_count, count(*) FILTER (isnan(value)) AS nan_count,
       null_count + nan_count AS missing_count, 100 * missing_count / nullif(count(cell), 0) AS percent
FROM (
    SELECT unnest(['raw', 'plausible']) AS stage, column_name FROM (DESCRIBE patients) WHERE column_name <> 'clinic_id'
)
LEFT JOIN cells USING (stage, column_name)
GROUP BY stage, column_name
