-- The rows of `inputs` as scored by each saved model; `recency` 1 is the model in use.
SELECT * EXCLUDE (model), model.model_id,
       1 / (1 + exp(-model.intercept - list_sum(list_transform(model.coefficients, lambda w, i:
           IF(model.stds[i] = 0, 0, w * (served[i] - model.means[i]) / model.stds[i]))))) AS has_disease,
       (has_disease > 0.5)::INT AS prediction,
       100 * greatest(has_disease, 1 - has_disease) AS confidence,
       CASE WHEN has_disease < 0.3 THEN 'low' WHEN has_disease < 0.6 THEN 'medium'
            WHEN has_disease < 0.8 THEN 'high' ELSE 'very_high' END AS risk_level
FROM (
    SELECT * EXCLUDE (models), unnest(models) AS model, generate_subscripts(models, 1) AS recency
    FROM (SELECT *, (SELECT list(saved_models ORDER BY model_id DESC) FROM saved_models) AS models FROM {served})
)
