WITH cases AS (SELECT model_id AS part, probability[2]::FLOAT AS score, cardio FROM holdout_scores),
     points AS {thresholds}
SELECT part AS model_id, tp, fp, score AS threshold, ppv AS precision, tpr AS recall FROM points
UNION ALL
SELECT DISTINCT part, 0, 0, NULL, 1, 0 FROM points
