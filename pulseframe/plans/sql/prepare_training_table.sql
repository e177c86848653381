WITH clean AS {stream_ingest_clean_patients} SELECT * EXCLUDE (bp_code) FROM {processed}
