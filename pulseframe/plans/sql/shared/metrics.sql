-- Confusion counts, weighted metrics and trapezoid areas for each `part` of `cases`.
WITH steps AS (
    SELECT *, lag(tpr, 1, 0) OVER downward AS tpr_before, lag(fpr, 1, 0) OVER downward AS fpr_before,
           lag(ppv) OVER downward AS ppv_before
    FROM {thresholds}
    WINDOW downward AS (PARTITION BY part ORDER BY score DESC)
), totals AS (
    SELECT part, count(*) AS thresholds, sum(positives + negatives)::BIGINT AS row_count,
           sum(IF(score > 0.5, 0, negatives))::BIGINT AS tn, sum(IF(score > 0.5, negatives, 0))::BIGINT AS fp,
           sum(IF(score > 0.5, 0, positives))::BIGINT AS fn, sum(IF(score > 0.5, positives, 0))::BIGINT AS tp,
           sum((fpr - fpr_before) * (tpr + tpr_before) / 2) AS roc_auc,
           sum((tpr - tpr_before) * (ppv + coalesce(ppv_before, ppv)) / 2) FILTER (fpr IS NOT NULL) AS pr_auc,
           sum((tpr - tpr_before) * (ppv + coalesce(ppv_before, 1)) / 2) FILTER (fpr IS NOT NULL) AS pr_auc_from_one
    FROM steps
    GROUP BY part
)
SELECT *, (tn + tp) / row_count AS accuracy,
       ((tp + fn) * IF(tp > 0, tp / (tp + fp), 0) + (tn + fp) * IF(tn > 0, tn / (tn + fn), 0)) / row_count
           AS weighted_precision,
       ((tp + fn) * IF(tp > 0, 2 * tp / (2 * tp + fp + fn), 0) + (tn + fp) * IF(tn > 0, 2 * tn / (2 * tn + fp + fn), 0))
           / row_count AS weighted_f1
FROM totals
