WITH inputs AS {clean_rows}, pairs AS (
    SELECT generate_subscripts(features, 1) AS place, unnest(features) AS training, unnest(served) AS serving
    FROM {training_features} JOIN {served} USING (id)
), names AS (
    SELECT unnest(list) AS feature, generate_subscripts(list, 1) AS place
    FROM (SELECT ['age_years', 'gender', 'height', 'weight', 'ap_hi', 'ap_lo', 'cholesterol', 'gluc', 'smoke', 'alco',
                  'active', 'bmi', 'pulse_pressure', 'bp_category_idx', 'age_group_idx', 'bmi_category_idx',
                  'risk_score'] AS list)
)
SELECT feature, count(training) AS row_count, count(*) FILTER (abs(training - serving) > 1e-9) AS differing,
       100 * differing / nullif(row_count, 0) AS percent, avg(training) AS mean_training, avg(serving) AS mean_serving,
       max(abs(training - serving)) AS max_abs_difference
FROM names LEFT JOIN pairs USING (place)
GROUP BY feature
