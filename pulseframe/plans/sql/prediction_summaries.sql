SELECT score_id, probability[1] AS no_disease, probability[2] AS has_disease, has_disease::FLOAT AS prob_positive,
       (has_disease > 0.5)::INT AS prediction, IF(has_disease > 0.5, 'disease', 'no_disease') AS prediction_label,
       100 * list_max(probability) AS confidence,
       CASE WHEN has_disease < 0.3 THEN 'low' WHEN has_disease < 0.6 THEN 'medium'
            WHEN has_disease < 0.8 THEN 'high' ELSE 'very_high' END AS risk_level
FROM holdout_scores
