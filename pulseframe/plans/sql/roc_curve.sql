WITH cases AS (SELECT model_id AS part, probability[2]::FLOAT AS score, cardio FROM holdout_scores),
     points AS {thresholds}
SELECT part AS model_id, tp, fp, score AS threshold, tpr, fpr
FROM points
WINDOW downward AS (PARTITION BY part ORDER BY score DESC)
QUALIFY row_number() OVER downward = 1
     OR lead([positives, negatives]) OVER downward IS DISTINCT FROM [positives, negatives]
UNION ALL
SELECT part, 0, 0, NULL, 0 * max(tpr), 0 * max(fpr) FROM points GROUP BY part
