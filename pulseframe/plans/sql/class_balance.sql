WITH classes AS (
    SELECT cardio, count(id) AS row_count, 100 * row_count / nullif(sum(row_count) OVER (), 0) AS percent,
           max(row_count) OVER () / nullif(min(row_count) OVER (), 0) AS imbalance_ratio
    FROM (SELECT unnest([0, 1]) AS cardio) LEFT JOIN {clean_rows} USING (cardio)
    GROUP BY cardio
)
SELECT *, CASE WHEN imbalance_ratio < 1.5 THEN 'balanced' WHEN imbalance_ratio < 3 THEN 'mild'
               ELSE 'severe' END AS verdict,
       CASE verdict WHEN 'balanced' THEN 'none' WHEN 'mild' THEN 'class_weights' ELSE 'oversampling' END AS advice
FROM classes
