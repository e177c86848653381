WITH repeats AS (
    SELECT 'with_id' AS basis, * EXCLUDE (clinic_id), count(*) AS copies FROM {plausible_rows} GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'without_id' AS basis, * EXCLUDE (id, clinic_id), count(*) AS copies FROM {plausible_rows} GROUP BY ALL
)
SELECT basis, coalesce(sum(copies), 0)::BIGINT AS total_rows, count(copies) AS unique_rows,
       total_rows - unique_rows AS duplicate_rows, count(*) FILTER (copies > 1) AS repeated_groups,
       coalesce(max(copies), 0) AS largest_group
FROM (SELECT unnest(['with_id', 'without_id']) AS basis) LEFT JOIN repeats USING (basis)
GROUP BY basis
