WITH inputs AS {scorable_rows}, cases AS (SELECT model_id AS part, has_disease AS score, cardio FROM {scored_by_all})
SELECT model_id, len(features)::INT AS feature_count, coalesce(tn, 0) AS tn, coalesce(fp, 0) AS fp,
       coalesce(fn, 0) AS fn, coalesce(tp, 0) AS tp, accuracy, roc_auc
FROM saved_models LEFT JOIN {metrics} ON model_id = part
