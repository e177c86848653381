WITH sides AS (
    SELECT true AS trained, * FROM {clean_patients}
    WHERE cardio IN (0, 1) AND COLUMNS('gender|cholesterol|gluc|smoke|alco|active') IS NOT NULL
    UNION ALL BY NAME
    SELECT false AS trained, * FROM {parse_request_bodies}
    SEMI JOIN (FROM {validate_api_requests} WHERE accepted) USING (request_id)
), names AS (
    SELECT ['age_years', 'gender', 'height', 'weight', 'ap_hi', 'ap_lo', 'cholesterol', 'gluc', 'smoke', 'alco',
            'active'] AS features
), cells AS (
    SELECT trained, unnest(features) AS feature,
           unnest([age_years, gender, height, weight, ap_hi, ap_lo, cholesterol, gluc, smoke, alco, active]) AS x
    FROM sides, names
), placed AS (
    SELECT *, min(x) FILTER (trained) OVER whole AS lowest, max(x) FILTER (trained) OVER whole AS highest,
           sum(trained::INT) OVER so_far / nullif(sum(trained::INT) OVER whole, 0)
           - sum((NOT trained)::INT) OVER so_far / nullif(sum((NOT trained)::INT) OVER whole, 0) AS gap
    FROM cells
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(x) FILTER (trained) AS training_rows, count(x) FILTER (NOT trained) AS request_rows,
       avg(x) FILTER (trained) AS training_mean, avg(x) FILTER (NOT trained) AS request_mean,
       IF(count(gap) > 0, count(x) FILTER (x < lowest), NULL) AS below_training,
       IF(count(gap) > 0, count(x) FILTER (x > highest), NULL) AS above_training, max(abs(gap)) AS ks_distance
FROM (SELECT unnest(features) AS feature FROM names) LEFT JOIN placed USING (feature)
GROUP BY feature
