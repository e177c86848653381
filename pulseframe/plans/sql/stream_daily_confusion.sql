SELECT model_id, make_timestamp(epoch_us(scored_at))::DATE AS score_date,
       count(*) FILTER (cardio = 0 AND probability[2] <= 0.5) AS tn,
       count(*) FILTER (cardio = 0 AND probability[2] > 0.5) AS fp,
       count(*) FILTER (cardio = 1 AND probability[2] <= 0.5) AS fn,
       count(*) FILTER (cardio = 1 AND probability[2] > 0.5) AS tp,
       count(*) - (tn + fp + fn + tp) AS unlabelled, (tn + tp) / nullif(tn + fp + fn + tp, 0) AS accuracy
FROM holdout_scores
GROUP BY model_id, score_date
