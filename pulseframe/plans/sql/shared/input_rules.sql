-- The inputs in order, with the limits of the service, the predictor and the form, and the predictor's default.
FROM (VALUES
    (1, 'age_years', false, [18, 100], [0, 120], [0, 100], 50),
    (2, 'gender', true, [1, 2], [1, 2], NULL, 1),
    (3, 'height', false, [100, 250], [50, 300], [100, 250], 165),
    (4, 'weight', false, [30, 200], [20, 300], [30, 200], 70),
    (5, 'ap_hi', false, [80, 250], [50, 300], [80, 250], 120),
    (6, 'ap_lo', false, [40, 150], [30, 200], [40, 150], 80),
    (7, 'cholesterol', true, [1, 3], [1, 3], NULL, 1),
    (8, 'gluc', true, [1, 3], [1, 3], NULL, 1),
    (9, 'smoke', true, [0, 1], [0, 1], NULL, 0),
    (10, 'alco', true, [0, 1], [0, 1], NULL, 0),
    (11, 'active', true, [0, 1], [0, 1], NULL, 1)
) AS rules(place, field, is_code, api, predictor, form, fallback)
