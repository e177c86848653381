WITH stages(stage, stage_no, row_count, column_count) AS (VALUES
    ('raw', 1, (SELECT count(*) FROM patients), 13),
    ('plausible', 2, (SELECT count(*) FROM {plausible_rows}), 14),
    ('distinct', 3, (SELECT count(*) FROM {clean_rows}), 14),
    ('engineered', 4, (SELECT count(*) FROM {engineered_rows}), 20),
    ('assembled', 5, (SELECT count(*) FROM {training_features}), 25)
)
SELECT stage, stage_no, row_count, coalesce(lag(row_count) OVER (ORDER BY stage_no) - row_count, 0) AS removed,
       100 * row_count / nullif(max(row_count) OVER (), 0) AS percent_of_raw, column_count
FROM stages
