WITH cases AS (SELECT model_id AS part, probability[2]::FLOAT AS score, cardio FROM holdout_scores)
SELECT part AS model_id, thresholds, roc_auc, pr_auc_from_one, pr_auc AS pr_auc_from_first FROM {metrics}
