SELECT DISTINCT * FROM {plausible_rows}
