WITH cases AS (SELECT 0 AS part, risk_score AS score, cardio FROM {engineered_rows})
SELECT score AS cutoff, tp, fp, tpr, fpr, (SELECT roc_auc FROM {metrics}) AS roc_auc FROM {thresholds}
