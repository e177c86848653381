WITH records AS (FROM patients) FROM {plausible}
