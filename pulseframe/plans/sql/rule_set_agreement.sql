WITH facts AS (
    SELECT *, age / 365 AS years,
           gender IN (1, 2) AND cholesterol IN (1, 2, 3) AND gluc IN (1, 2, 3)
               AND smoke IN (0, 1) AND alco IN (0, 1) AND active IN (0, 1) AS known_codes,
           height BETWEEN 100 AND 250 AND weight BETWEEN 30 AND 200
               AND ap_hi BETWEEN 80 AND 250 AND ap_lo BETWEEN 40 AND 150 AND ap_hi > ap_lo AS servable
    FROM (SELECT DISTINCT * FROM patients)
), verdicts AS (
    SELECT id IN (SELECT id FROM {plausible_rows}) AS training_ok,
           (years BETWEEN 18 AND 100 AND servable AND known_codes) IS TRUE AS api_ok,
           (years BETWEEN 0 AND 120 AND height BETWEEN 50 AND 300 AND weight BETWEEN 20 AND 300
               AND ap_hi BETWEEN 50 AND 300 AND ap_lo BETWEEN 30 AND 200 AND ap_hi > ap_lo AND known_codes)
               IS TRUE AS predictor_ok,
           (years BETWEEN 0 AND 100 AND servable AND weight / pow(height / 100, 2) BETWEEN 10 AND 60
               AND list_count([gender, cholesterol, gluc, smoke, alco, active]) = 6) IS TRUE AS form_ok
    FROM facts
)
SELECT *, count(*) AS row_count, 100 * count(*) / (SELECT count(*) FROM facts) AS percent FROM verdicts GROUP BY ALL
