WITH names AS (
    SELECT unnest(list) AS name, generate_subscripts(list, 1) AS place
    FROM (SELECT ['age_years', 'gender', 'height', 'weight', 'ap_hi', 'ap_lo',
                  'cholesterol', 'gluc', 'smoke', 'alco', 'active', 'cardio'] AS list)
), cells AS (
    SELECT id, unnest(list) AS value, generate_subscripts(list, 1) AS place
    FROM (SELECT id, [age_years, gender, height, weight, ap_hi, ap_lo,
                      cholesterol, gluc, smoke, alco, active, cardio] AS list FROM {clean_rows})
), pairs AS (
    SELECT a.place AS place_a, b.place AS place_b, count(a.value + b.value) AS n, corr(a.value, b.value) AS correlation
    FROM cells a JOIN cells b ON a.id = b.id AND a.place > b.place
    GROUP BY ALL
)
SELECT a.name AS column_a, b.name AS column_b, coalesce(n, 0) AS n, nullif(correlation, 'NaN'::DOUBLE) AS correlation
FROM names a JOIN names b ON a.place > b.place
LEFT JOIN pairs ON place_a = a.place AND place_b = b.place
