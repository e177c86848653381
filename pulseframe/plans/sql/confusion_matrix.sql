SELECT *, 100 * row_count / sum(row_count) OVER (PARTITION BY model_id) AS percent
FROM (
    SELECT model_id, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
           unnest(['tn', 'fp', 'fn', 'tp']) AS cell, unnest([tn, fp, fn, tp]) AS row_count
    FROM {publish_model_metrics}
)
