SELECT {'measure': measure, 'stage': 'before'} AS part, value, false AS changed FROM {measure_values}
UNION ALL
SELECT {'measure': measure, 'stage': 'after'}, clipped, clipped <> value FROM {measure_values}
