WITH cells AS (
    SELECT file_name, nullif(unnest(fields), '') AS text,
           unnest(['id', 'age', 'gender', 'height', 'weight', 'ap_hi', 'ap_lo',
                   'cholesterol', 'gluc', 'smoke', 'alco', 'active', 'cardio']) AS column_name
    FROM {csv_fields}
), spelled AS (
    SELECT *, regexp_full_match(text, '[+-]?[0-9]+') AS is_whole,
           regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_decimal
    FROM cells
)
SELECT file_name, column_name,
       CASE WHEN bool_and(is_whole) AND count(try_cast(text AS INT)) = count(text) THEN 'int'
            WHEN bool_and(is_whole) AND count(try_cast(text AS BIGINT)) = count(text) THEN 'bigint'
            WHEN bool_and(is_decimal) THEN 'double' ELSE 'string' END AS inferred_type,
       count(text) AS filled_count, count(*) - count(text) AS empty_count
FROM spelled
GROUP BY file_name, column_name
