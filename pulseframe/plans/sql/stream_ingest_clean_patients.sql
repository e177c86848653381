WITH records AS {ingest_patient_csv} SELECT DISTINCT * FROM {plausible}
