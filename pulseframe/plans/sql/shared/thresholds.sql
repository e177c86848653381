-- For each `part` and distinct `score` of `cases`, the rows of either class at and above it.
SELECT part, score, count(*) FILTER (cardio = 1) AS positives, count(*) FILTER (cardio = 0) AS negatives,
       (sum(positives) OVER downward)::BIGINT AS tp, (sum(negatives) OVER downward)::BIGINT AS fp,
       tp / nullif(sum(positives) OVER (PARTITION BY part), 0) AS tpr,
       fp / nullif(sum(negatives) OVER (PARTITION BY part), 0) AS fpr,
       tp / (tp + fp) AS ppv
FROM cases
WHERE cardio IN (0, 1) AND score IS NOT NULL
GROUP BY part, score
WINDOW downward AS (PARTITION BY part ORDER BY score DESC)
