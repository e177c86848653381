WITH typed AS (
    SELECT fields, try_cast(fields[1] AS BIGINT) AS id, try_cast(fields[2] AS INT) AS age,
           try_cast(fields[3] AS INT) AS gender, try_cast(fields[4] AS INT) AS height,
           try_cast(fields[5] AS DOUBLE) AS weight, try_cast(fields[6] AS INT) AS ap_hi,
           try_cast(fields[7] AS INT) AS ap_lo, try_cast(fields[8] AS INT) AS cholesterol,
           try_cast(fields[9] AS INT) AS gluc, try_cast(fields[10] AS INT) AS smoke,
           try_cast(fields[11] AS INT) AS alco, try_cast(fields[12] AS INT) AS active,
           try_cast(fields[13] AS INT) AS cardio
    FROM {csv_fields}
)
SELECT * EXCLUDE (fields)
FROM typed
WHERE list_bool_and(list_transform(fields, lambda field, place: CASE
    WHEN field = '' THEN true
    WHEN place = 5 THEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
        AND coalesce(isfinite(try_cast(field AS DOUBLE)), false)
    WHEN NOT regexp_full_match(field, '[+-]?[0-9]+') THEN false
    WHEN place = 1 THEN try_cast(field AS BIGINT) IS NOT NULL
    ELSE try_cast(field AS INT) IS NOT NULL
END))
