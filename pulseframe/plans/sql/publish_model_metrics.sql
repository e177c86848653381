WITH cases AS (SELECT model_id AS part, probability[2] AS score, cardio FROM holdout_scores)
SELECT part AS model_id, tn, fp, fn, tp, accuracy, weighted_precision, accuracy AS weighted_recall, weighted_f1,
       roc_auc, pr_auc
FROM {metrics}
