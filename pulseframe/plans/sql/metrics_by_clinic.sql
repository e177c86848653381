WITH cases AS (SELECT struct_pack(model_id, clinic_id) AS part, probability[2] AS score, cardio FROM holdout_scores)
SELECT part.model_id, part.clinic_id, row_count, fn + tp AS positives,
       accuracy, weighted_precision, weighted_f1, roc_auc
FROM {metrics}
