SELECT model_id, risk_level, count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY model_id) AS percent,
       avg(has_disease) AS mean_probability, count(*) FILTER (cardio IN (0, 1)) AS labelled,
       count(*) FILTER (cardio = 1) AS positives, positives / nullif(labelled, 0) AS disease_rate
FROM holdout_scores JOIN {prediction_summaries} USING (score_id)
GROUP BY model_id, risk_level
